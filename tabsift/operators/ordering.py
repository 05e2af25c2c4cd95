"""Global positions and running totals without funnelling rows through one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row into a single
partition. That is fine when the input has a proven small bound, and wrong
otherwise. :func:`running_totals` therefore checks the row count first:

* up to ``small_rows`` rows: one ordinary window (bounded by the check);
* beyond: range-partition by the order, write the rows with their partition
  id to the checkpoint folder so the ids are stable, total each partition (one row per partition), turn the totals into
  offsets on that table, join them and add a per-partition running sum. Every
  step is distributed.

The order must be total (no two rows equal on the order columns) for the
result to be deterministic; callers order by a key plus a tie-breaker.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsift.session import materialize

# Inputs with at most this many rows are ordered in one window partition.
SMALL_ROWS = 200_000


def _sort_key(c: str | Column) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def running_totals(
    df: DataFrame,
    order: Sequence[str | Column],
    sums: Sequence[str],
    prefix: str = "before_",
    partition_by: Sequence[str] = (),
    small_rows: int | None = None,
) -> DataFrame:
    """Add ``prefix + c`` = sum of ``c`` over rows strictly before each row.

    ``partition_by`` restarts the totals per group (the group columns lead the
    order); rows are still spread by range partitioning, so one big group does
    not land in one task.
    """
    small_rows = SMALL_ROWS if small_rows is None else small_rows
    keys = [_sort_key(c) for c in [*partition_by, *order]]
    df = materialize(df, "to-order")
    n_rows = df.count()
    if n_rows <= small_rows:
        w = Window.partitionBy(*partition_by).orderBy(*[_sort_key(c) for c in order])
        w = w.rowsBetween(Window.unboundedPreceding, -1)
        return df.select("*", *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(prefix + c) for c in sums])

    spark = df.sparkSession
    n_parts = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), n_rows // 1000 + 1))
    # The partition id is stored as a column, so the written table keeps each
    # row's range however the files are read back.
    ranged = materialize(
        df.repartitionByRange(n_parts, *keys).withColumn("_part", F.spark_partition_id()), "ranged"
    )
    # Per (partition, group) totals: at most #partitions x #groups-spanning rows.
    grp = [*partition_by]
    totals = ranged.groupBy("_part", *grp).agg(*[F.sum(c).alias(c) for c in sums])
    # Offsets over the small totals table: rows of earlier partitions of the same group.
    w_tot = Window.partitionBy(*grp).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part", *grp, *[F.coalesce(F.sum(c).over(w_tot), F.lit(0)).alias("_off_" + c) for c in sums]
    )
    w_in = (
        Window.partitionBy("_part", *grp)
        .orderBy(*[_sort_key(c) for c in order])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # NULL is a group like any other, so the groups are compared NULL-safely.
    offsets = offsets.withColumnsRenamed({c: "_of_" + c for c in ["_part", *grp]})
    same = [F.col(c).eqNullSafe(F.col("_of_" + c)) for c in ["_part", *grp]]
    joined = ranged.join(offsets, reduce(and_, same))
    return joined.select(
        *df.columns,
        *[(F.col("_off_" + c) + F.coalesce(F.sum(c).over(w_in), F.lit(0))).alias(prefix + c) for c in sums],
    )


def positions(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str = "position",
    partition_by: Sequence[str] = (),
    start: int = 1,
    small_rows: int | None = None,
) -> DataFrame:
    """Add a gap-free position (``start``, ``start`` + 1, ...) in the given total order."""
    tmp = "_one"
    out = running_totals(
        df.withColumn(tmp, F.lit(1).cast("long")), order, [tmp], prefix="_before",
        partition_by=partition_by, small_rows=small_rows,
    )
    return out.withColumn(name, F.col("_before" + tmp) + F.lit(start)).drop(tmp, "_before" + tmp)
