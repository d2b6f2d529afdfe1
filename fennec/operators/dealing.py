"""How many tasks a shuffle by key needs.

Files and shuffled blocks of repetitive tables are small for their number of rows, so
sizes in bytes give a task many more rows than its memory suits.  Rows are counted
instead; for Parquet that reads only the footers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def tasks_for(rows: DataFrame) -> int:
    """The number of tasks that get about ``ROWS_PER_TASK`` of these rows each."""
    return max(1, -(-rows.count() // ROWS_PER_TASK))
