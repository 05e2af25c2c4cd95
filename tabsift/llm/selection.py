"""Help with large tables of texts: giving rows their own numbers, picking rows by a list of identifiers, and sizing batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.session import materialize

#: Up to so many identifiers (about 20 MB) go to every task; more are joined by a shuffle.
MAX_SENT_IDS = 500_000


def rows_with_ids(rows: DataFrame, ids: DataFrame, column: str, how: str = "left_semi") -> DataFrame:
    """The rows whose ``column`` is in the first column of ``ids``, or with ``left_anti`` the others.

    ``ids`` should be a written table, since it is counted first.
    """
    listed = ids.select(F.col(ids.columns[0]).alias("listed_id"))
    if listed.limit(MAX_SENT_IDS + 1).count() <= MAX_SENT_IDS:
        listed = F.broadcast(listed)
    return rows.join(listed, F.col(column) == F.col("listed_id"), how)


def number_rows(rows: DataFrame, order: str, name: str) -> DataFrame:
    """``rows`` as a written table with row_id, a number that no two rows share and that rises with ``order``.

    Rows without a value in ``order`` come last. The table is written because
    the numbers could differ each time they are computed.
    """
    place = F.monotonically_increasing_id()  # deals out the rows of one identifier, or without any
    ordered = rows.withColumn("row_id", place).sort(F.col(order).asc_nulls_last(), "row_id")
    return materialize(ordered.withColumn("row_id", F.monotonically_increasing_id()), name)


def send_few_texts_at_a_time(spark: SparkSession, rows: int = 1_000) -> None:
    """Have Python workers of this session get ``rows`` rows at a time, unless it has a smaller limit.

    Spark's own limit suits rows of numbers; as many whole texts take hundreds
    of megabytes in each worker and in the executor beside it.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, rows)
