"""Jobs over a folder of log tables.

Each job takes ``(spark, tables_dir)`` where ``tables_dir`` holds
``transaction_records.parquet``, ``account_records.parquet`` and
``offset_commits.parquet``, runs the operators and returns a DataFrame.
Jobs that store results write under :func:`ledgerwatch.session.work_dir`.
"""
