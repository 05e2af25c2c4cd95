"""Records that arrive again and again: which deliveries count, and what each key's latest record is.

A delivery sends a file of records; the same file may be sent twice, and a
later file may bring a newer record of a key. All steps are grouped
aggregates with map-side combining, so a file sent often or a key with very
many records never gathers its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsift.sources.csv_text import field_count

#: When a record was written, then its place among the deliveries.
RECORD_ORDER = ("exported_at", "file_id", "line_no")


def first_deliveries(files: DataFrame) -> DataFrame:
    """The delivery of each file name that came first (by received_at, then file_id)."""
    others = [c for c in files.columns if c not in ("received_at", "file_id", "file_name")]
    first = F.min(F.struct("received_at", "file_id", *others)).alias("_first")
    return files.groupBy("file_name").agg(first).select("_first.*", "file_name").select(*files.columns)


def new_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Non-empty data lines of first deliveries with their file's exported_at."""
    counted = first_deliveries(files).select("file_id", "exported_at")
    return lines.where((F.col("line_no") > 0) & (F.col("line") != "")).join(counted, "file_id")


def split_malformed(lines: DataFrame, n_fields: int) -> tuple[DataFrame, DataFrame]:
    """Lines with exactly ``n_fields`` fields, and all others."""
    right = F.coalesce(field_count("line") == n_fields, F.lit(False))
    return lines.where(right), lines.where(~right)


def latest_records(records: DataFrame, key: str, nobody: Sequence[str] = (), order: Sequence[str] = RECORD_ORDER) -> DataFrame:
    """Each key's last record by ``order``, taken whole: its NULLs are not filled from older ones.

    A NULL key and the texts in ``nobody`` identify nothing, so each of their
    records is kept. ``order`` must tell all records apart.
    """
    nameless = F.col(key).isNull() | F.col(key).isin(*nobody)
    own = F.when(nameless, F.struct(*order))
    rest = [c for c in records.columns if c not in order]
    latest = F.max(F.struct(*order, *rest)).alias("_latest")
    return records.groupBy(F.col(key).alias("_key"), own.alias("_own")).agg(latest).select("_latest.*").select(*records.columns)
