"""Predefined queries over an archive directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Dates are keyword arguments whose defaults assume an archive covering April 2022 to March 2024. Queries
that run a write job point it at a new directory under ``spark.checkpoint.dir`` and return the data it
wrote, so they never touch production outputs.
"""

from datetime import date

ARCHIVE_START = date(2022, 4, 1)
ARCHIVE_END = date(2024, 3, 31)
