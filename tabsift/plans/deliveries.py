"""The merged table of all deliveries: each subscriber's latest record, and the lines that are no records."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tabsift.operators.extracts import parsed_rows
from tabsift.operators.records import RECORD_ORDER, latest_records, new_lines, split_malformed
from tabsift.plans.spec import ColumnRoles
from tabsift.session import checkpoint_dir

#: The identifier that exporting systems write for accounts without one.
PLACEHOLDER = "0000-UNASG"


@dataclass
class Merged:
    """The two tables that :func:`merge_deliveries` wrote."""

    current: DataFrame
    malformed: DataFrame


def merge_deliveries(files: DataFrame, lines: DataFrame, roles: ColumnRoles, folder: str | None = None) -> Merged:
    """Write each subscriber's latest record, and in a table of its own every line that is no record.

    Only the first delivery of a file name counts, so sending a file again
    changes nothing. The latest record is that of the file exported last,
    whenever it arrived. Records without an identifier, or with the placeholder,
    are all kept. The tables go to ``current`` and ``malformed`` in ``folder``,
    by default a new one in the checkpoint folder.
    """
    spark = files.sparkSession
    folder = folder or f"{checkpoint_dir(spark).rstrip('/')}/merged-{uuid.uuid4().hex}"
    right, wrong = split_malformed(new_lines(files, lines), len(roles.columns))
    wrong.select("file_id", "line_no", "line").write.parquet(f"{folder}/malformed")
    records = parsed_rows(right, roles.columns, keep=("file_id", "line_no", "exported_at"))
    current = latest_records(records, roles.identifier, [PLACEHOLDER], RECORD_ORDER)
    current.select("file_id", "line_no", "exported_at", *roles.columns).write.parquet(f"{folder}/current")
    return Merged(spark.read.parquet(f"{folder}/current"), spark.read.parquet(f"{folder}/malformed"))
