"""stonefly: everyday data-engineering operators on Spark DataFrames.

Operators are plain functions from DataFrames to DataFrames (usable with
``df.transform``) or Column helpers. Jobs that bind them to the retail,
payroll and migration tables live in ``stonefly.plans``.
"""

__version__ = "0.1.0"
