"""Loading the subscriber tables of a data folder.

``subscriber_rows`` is the raw export (21 nullable text columns, as a header
CSV loads). ``column_roles`` names each column's role, fill strategy and
outlier bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabsift.plans.spec import ColumnRoles, roles_from_table
from tabsift.sources.tables import read_table

SUBSCRIBERS = "subscriber_rows"
ROLES = "column_roles"
EXPORT_FILES = "export_files"
EXPORT_LINES = "export_lines"


def subscribers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SUBSCRIBERS)


def roles(spark: SparkSession, folder: str) -> ColumnRoles:
    return roles_from_table(read_table(spark, folder, ROLES))
