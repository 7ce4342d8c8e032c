"""Whole jobs over a folder of tables, one function per query.

Each function takes ``(spark, tables)``, where ``tables`` is a folder holding
``reading_messages``, ``alert_messages``, ``lake_lines`` and ``lake_commits``
as Parquet, and returns a DataFrame. Outputs a job must write (report CSVs, a
quarantine table, a replay dump) go under the session's shared checkpoint
folder.
"""
