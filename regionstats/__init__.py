"""regionstats: statistical workbooks to double-count-free tables, on Spark."""

__version__ = "0.1.0"
