"""Jobs over the retail, payroll and migration tables.

Each public job takes ``(spark, root)``, where ``root`` is the folder holding
the tables as ``<name>.parquet``, and returns a DataFrame. Where a job's
answer can be stated in SQL, the SQL is a module-level constant beside it.
"""
