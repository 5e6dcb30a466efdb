"""Structured Streaming jobs that apply the issuer's business rules.

Each job has a function that turns a streaming DataFrame from any source into a configured ``DataStreamWriter``,
and an entry point ``(spark, input_dir, output_dir=None, inbox=None)``. The entry point processes the Parquet
files available in ``inbox`` and stops; rerunning it with the same ``output_dir`` resumes where it left off.
Without an ``inbox``, it backfills by replaying the corresponding input table in several micro-batches.
"""
