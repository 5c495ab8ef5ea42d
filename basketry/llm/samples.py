"""Bounded samples of labelled rows, on which the classifiers of this package are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def about(rows: DataFrame, size: int, key: str = "doc_id") -> DataFrame:
    """All of ``rows`` if there are at most ``size``, else about ``size`` of them, chosen by the hash of ``key``."""
    count = rows.count()
    if count <= size:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) < int(size / count * (1 << 30)))


def held_out(key: str = "doc_id") -> Column:
    """True for the third of the documents that no classifier learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))
