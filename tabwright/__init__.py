"""tabwright: tabular preparation and binary classification as Spark DataFrame jobs.

The package reads passenger manifests (typed tables, CSV files or raw text lines),
profiles and repairs them, recodes and imputes columns, attaches labels, builds
model features and tunes and scores logistic regression models.  Every step is a
function from DataFrames to DataFrames so that Catalyst plans the whole chain.

Sub-packages:

* ``sources``   -- readers and writers (Parquet tables, CSV, text lines, text sinks).
* ``functions`` -- column expressions (recoding, line tokenising, strict casts).
* ``operators`` -- table-level operators (preparation, profiling, keyed aggregates,
  raw-record parsing, feature fitting, model tuning, keyed upserts).
* ``plans``     -- the end-to-end jobs over the passenger tables, one function per job.
* ``streaming`` -- Structured Streaming versions of the ingest, label and scoring jobs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
