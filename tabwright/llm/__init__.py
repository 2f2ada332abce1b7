"""Operators that turn a raw text corpus into language-model training data.

Each module holds one operator with its own interface, and a job of ``(spark, folder)`` that
applies it to the tables of a folder.  Nothing else in the library imports this subpackage.
"""
