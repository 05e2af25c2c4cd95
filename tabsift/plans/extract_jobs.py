"""Named jobs over delivered subscriber extracts.

The deliveries are ``export_files`` (one row per file) and ``export_lines``
(one row per physical line). The 21 column names of an extract are the
data table's columns, in the order of ``column_roles``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.operators import extracts
from tabsift.operators.association import rarer_label
from tabsift.plans.deliveries import merge_deliveries
from tabsift.plans.subscribers import EXPORT_FILES, EXPORT_LINES, roles, subscribers
from tabsift.session import checkpoint_dir
from tabsift.sources.csv_text import read_csv
from tabsift.sources.tables import read_table


def _inputs(spark: SparkSession, folder: str):
    return (
        read_table(spark, folder, EXPORT_FILES),
        read_table(spark, folder, EXPORT_LINES),
        list(roles(spark, folder).columns),
    )


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line parsed as header CSV: file id, line number and 21 text columns."""
    _, lines, columns = _inputs(spark, folder)
    return extracts.parsed_rows(lines, columns)


def extract_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """One validation row per delivery: header check, data, short and long lines, re-delivery."""
    files, lines, columns = _inputs(spark, folder)
    return extracts.extract_inventory(files, lines, columns)


def null_profile_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """``(source_system, column, n_rows, n_null)`` over the parsed extract rows."""
    files, lines, columns = _inputs(spark, folder)
    return extracts.null_profile_by_source(files, lines, columns)


def label_share_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per exporting system: parsed rows, unlabelled rows and the share of labelled rows with the rarer label.

    The rarer label is that of the subscriber table; the text ``NA`` in an extract is no label.
    """
    files, lines, columns = _inputs(spark, folder)
    label = roles(spark, folder).label
    rows = extracts.parsed_rows(lines, columns, keep=("file_id",))
    rows = rows.withColumn(label, F.when(F.col(label) != "NA", F.col(label)))
    return extracts.label_share_by_source(files, rows, label, rarer_label(subscribers(spark, folder), label))


def unparsable_numeric_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per exporting system, the measure texts that do not parse as numbers, with counts."""
    files, lines, columns = _inputs(spark, folder)
    rows = extracts.parsed_rows(lines, columns, keep=("file_id",))
    return extracts.unparsable_by_source(files, rows, list(roles(spark, folder).numeric))


def current_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Each subscriber's latest record over all deliveries; malformed lines go to a table beside it."""
    files, lines, _ = _inputs(spark, folder)
    return merge_deliveries(files, lines, roles(spark, folder)).current


def load_extracts(
    spark: SparkSession, csv_path: str | list[str], columns: list[str], output: str | None = None
) -> DataFrame:
    """Read header CSV extracts (all columns text, no inference) and write them as one Parquet table.

    ``output`` defaults to a new folder under the checkpoint folder. Returns
    the written table read back, so the result is exactly what was stored.
    """
    target = output or f"{checkpoint_dir(spark).rstrip('/')}/subscriber_extracts-{uuid.uuid4().hex}"
    read_csv(spark, csv_path, columns).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
