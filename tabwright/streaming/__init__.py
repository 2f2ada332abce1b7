"""Structured Streaming versions of the ingest, label and scoring jobs.

Every stream keeps its progress in a checkpoint folder, so a stopped query restarts where
it left off: file sinks commit each micro-batch exactly once through their metadata log,
and keyed tables take a replayed batch again without changing their rows.
"""
