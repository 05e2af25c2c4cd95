"""Validation and parsing of delivered CSV extracts kept as tables of lines.

``files`` has one row per delivery (``file_id, file_name, source_system,
received_at, ...``); ``lines`` one row per physical line (``file_id, line_no,
line``), line 0 being the header. Work is grouped per delivery after a
per-line projection, so every line is handled in parallel and only one small
row per file is shuffled; a re-delivery is found with a window over the
deliveries of one file name, a group as small as the number of re-sends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabsift.functions.numbers import is_number
from tabsift.sources.csv_text import field_count, parse_csv_lines

INVENTORY_COLUMNS = (
    "file_id", "file_name", "source_system", "received_at",
    "header_ok", "n_data_lines", "n_short", "n_long", "is_redelivery",
)


def expected_header(columns: Sequence[str]) -> str:
    return ",".join(columns)


def line_facts(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per-file facts: header check, data lines, short and long lines."""
    width = len(columns)
    is_data = (F.col("line_no") > 0) & (F.col("line") != "")
    fields = field_count("line")
    return lines.groupBy("file_id").agg(
        F.max(F.when(F.col("line_no") == 0, F.col("line") == F.lit(expected_header(columns)))).alias("header_ok"),
        F.count_if(is_data).alias("n_data_lines"),
        F.count_if(is_data & (fields < width)).alias("n_short"),
        F.count_if(is_data & (fields > width)).alias("n_long"),
    )


def mark_redeliveries(files: DataFrame) -> DataFrame:
    """Add ``is_redelivery``: an earlier delivery (received_at, then file_id) of the same file name exists."""
    w = Window.partitionBy("file_name").orderBy(F.col("received_at").asc(), F.col("file_id").asc())
    return files.withColumn("is_redelivery", F.row_number().over(w) > 1)


def extract_inventory(files: DataFrame, lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One validation row per delivery; a header-only or empty file has zero counts."""
    return inventory_from_facts(files, line_facts(lines, columns))


def inventory_from_facts(files: DataFrame, facts: DataFrame) -> DataFrame:
    """Deliveries joined with their per-file facts, re-deliveries marked."""
    marked = mark_redeliveries(files.select("file_id", "file_name", "source_system", "received_at"))
    joined = marked.join(facts, "file_id", "left")
    return joined.select(
        "file_id", "file_name", "source_system", "received_at",
        F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_data_lines", "n_short", "n_long")],
        "is_redelivery",
    )


def parsed_rows(lines: DataFrame, columns: Sequence[str], keep: Sequence[str] = ("file_id", "line_no")) -> DataFrame:
    """Data lines parsed as header CSV into ``columns``, keeping the source file and line."""
    return parse_csv_lines(lines, columns, keep=keep)


def null_profile_by_source(files: DataFrame, lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(source_system, column, n_rows, n_null)`` over parsed rows; re-deliveries count again.

    NULLs are first counted per file (map-side), then the per-file totals meet
    the delivery table, so the join moves one row per file rather than per line.
    """
    rows = parsed_rows(lines, columns, keep=("file_id",))
    per_file = rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_z{i}") for i, c in enumerate(columns)],
    )
    by_source = per_file.join(files.select("file_id", "source_system"), "file_id").groupBy("source_system").agg(
        F.sum("_n").alias("n_rows"), *[F.sum(f"_z{i}").alias(f"_z{i}") for i in range(len(columns))]
    )
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_z{i}").alias("n_null")) for i, c in enumerate(columns)])
    ).alias("_c")
    return by_source.select("source_system", "n_rows", cells).select(
        "source_system", "_c.column", F.col("n_rows").cast("long"), F.col("_c.n_null").cast("long").alias("n_null")
    )


def label_share_by_source(files: DataFrame, rows: DataFrame, label: str, positive: str | None) -> DataFrame:
    """``(source_system, n_rows, n_unlabelled, n_positive, positive_share)`` over parsed extract rows.

    ``positive_share`` is the share of labelled rows carrying ``positive``.
    Counts are taken per file first, so only one row per file meets the
    delivery table.
    """
    y = F.col(label)
    per_file = rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(y.isNull()).alias("n_unlabelled"),
        F.count_if(F.coalesce(y == F.lit(positive), F.lit(False))).alias("n_positive"),
    )
    by_source = per_file.join(files.select("file_id", "source_system"), "file_id").groupBy("source_system").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("n_rows", "n_unlabelled", "n_positive")]
    )
    share = F.try_divide(F.col("n_positive").cast("double"), F.col("n_rows") - F.col("n_unlabelled"))
    return by_source.select(
        "source_system", F.lit(positive).alias("positive_label"), "n_rows", "n_unlabelled", "n_positive",
        share.alias("positive_share"),
    )


def unparsable_by_source(files: DataFrame, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(source_system, column, value, n)``: measure texts that do not parse, per exporting system."""
    pairs = rows.select(
        "file_id",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])).alias("_p"),
    ).select("file_id", "_p.column", "_p.value")
    bad = pairs.where(F.col("value").isNotNull() & ~is_number("value"))
    per_file = bad.groupBy("file_id", "column", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_file.join(files.select("file_id", "source_system"), "file_id").groupBy(
        "source_system", "column", "value"
    ).agg(F.sum("n").cast("long").alias("n"))
