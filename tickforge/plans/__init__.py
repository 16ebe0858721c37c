"""Jobs composed from operators.

Functions taking ``(spark, tables_dir)`` run one job over the Parquet tables
in ``tables_dir`` (``markets``, ``feed_messages``, ``archive_ticks``,
``remote_ticks``, ``local_ticks``, ``stored_bars``, ``bar_history``,
``day_requests``) and return its result as a DataFrame.  Jobs that change a
table write a new tick or bar store under ``spark.checkpoint.dir`` (the given
tables stay untouched) and return the store read back.
"""
