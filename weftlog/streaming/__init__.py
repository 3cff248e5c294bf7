"""Structured Streaming versions of the jobs.

Each job reads its raw tables as streams in arrival order, keeps its state in the
checkpoint folder, and writes to an append-only or idempotent per-batch sink.  The
``(spark, data_dir)`` jobs replay the stored tables through the stream in time slices,
stop after part of the input and restart from the checkpoint, then release pending
state with an end-of-input marker; their final output equals the batch job's.
"""
