"""Joining a dictionary to the column whose values it describes, whatever its size and however uneven the values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A dictionary of up to so many bytes is broadcast.
BROADCAST_BYTES = 32 << 20
#: A value that at least one row in so many holds is spread over many tasks.
HOT_FRACTION = 2_000


def look_up(df: DataFrame, column: str, dictionary: DataFrame, name: str, n_bytes: int, rows: int) -> DataFrame:
    """``df`` with ``name``: what ``dictionary`` (value, n, result) has for each row's ``column``, else NULL.

    ``n`` says how many of the ``rows`` hold a value, and ``n_bytes`` is the
    dictionary's size. Beyond ``BROADCAST_BYTES`` the join shuffles, and the
    few values that very many rows hold (``HOT_FRACTION`` at most) are salted.
    """
    cols = [*df.columns, name]
    if n_bytes <= BROADCAST_BYTES:
        small = F.broadcast(dictionary.select(F.col("value").alias("_v"), F.col("result").alias(name)))
        return df.join(small, df[column] == small["_v"], "left").select(*cols)
    hot = [r["value"] for r in dictionary.where(F.col("n") >= max(1, rows // HOT_FRACTION)).select("value").collect()]
    buckets = max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    spread = F.pmod(F.xxhash64(*df.columns), F.lit(buckets))
    salt = F.when(F.col(column).isNull() | F.col(column).isin(hot), spread).otherwise(F.lit(0))
    left = df.withColumn("_salt", salt.cast("int"))
    salts = F.when(F.col("value").isin(hot), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    right = dictionary.select(F.col("value").alias("_v"), F.col("result").alias(name), F.explode(salts).alias("_rsalt"))
    return left.join(right, (left[column] == right["_v"]) & (left["_salt"] == right["_rsalt"]), "left").select(*cols)
