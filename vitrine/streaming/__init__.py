"""Incremental jobs on Structured Streaming.

Every job reads files with a declared schema, keeps its progress in a
checkpoint folder and runs with ``availableNow``: it processes what has
arrived, then stops; the next run resumes from the checkpoint. Appends go to a
parquet file sink, whose commit log makes each micro-batch land exactly once.
Aggregates are written per micro-batch into ``epoch=<n>`` folders that a
replayed batch overwrites, so a restart never counts twice.
"""
