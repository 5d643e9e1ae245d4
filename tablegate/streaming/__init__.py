"""Streaming jobs that update tables incrementally as files arrive.

Each job processes the files added since its last run and then stops, so it can run on any schedule. To resume,
rerun it with the same ``output_dir``, which holds both its checkpoint and its tables.

Rows can arrive weeks late or with incorrect timestamps, and none may be lost. A watermark would drop such
rows, and without one Spark's state store would grow without bound. State is therefore kept in Parquet
tables, and every write is keyed by micro-batch ID so that replays are idempotent.
"""
