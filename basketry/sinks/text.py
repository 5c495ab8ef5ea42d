"""Text and table outputs.

Outputs are folders of part files written by many tasks. Sorted outputs are range partitioned,
so reading the part files in name order gives the lines in order; no single task writes
everything. Overwrite mode replaces an earlier output completely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def write_text(df: DataFrame, path: str, value: Column | str = "value", order_by: list[Column] | None = None) -> None:
    """Write one text output, replacing any earlier one; lines in ``order_by`` order if given."""
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    out.select(value if isinstance(value, Column) else out[value]).write.mode("overwrite").text(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write a parquet table, replacing any earlier one at ``path``."""
    df.write.mode("overwrite").parquet(path)
