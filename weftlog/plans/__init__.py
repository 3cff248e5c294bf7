"""End-to-end jobs over the game-log tables.

Each public job takes ``(spark, data_dir)``, reads the raw tables it needs from
``data_dir`` and returns its result as a DataFrame with the documented columns.  Jobs
with side effects (sinks, quarantine folders, streaming checkpoints) write under the
session's checkpoint folder and return what they wrote.
"""
