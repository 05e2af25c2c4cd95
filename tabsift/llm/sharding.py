"""Placement of rows on named shards by a lookup table that barely changes when a shard comes or goes.

Each shard has its own order of preference over the slots of a table of prime
size. The shards take turns, each claiming the first free slot in its order,
until no slot is free. So every shard owns almost equally many slots, and
losing one shard moves few rows but its own. A row's slot is the hash of its
key modulo the table's size; the table, a few hundred kilobytes whatever the
data, is broadcast.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots in the table: a prime, and over a hundred times the number of shards.
TABLE_SIZE = 65537


def claim_slots(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The index of the owning shard for each slot. ``size`` must be prime and no less than the number of shards."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > size:
        raise ValueError("name between one shard and one shard a slot, each once")
    if size < 2 or any(size % k == 0 for k in range(2, int(size ** 0.5) + 1)):
        raise ValueError(f"{size} is not prime")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    places = [int.from_bytes(d[:8], "big") % size for d in digests]
    steps = [int.from_bytes(d[8:16], "big") % (size - 1) + 1 for d in digests]
    owners = [-1] * size
    free = size
    while free:
        for shard, step in enumerate(steps):
            place = places[shard]
            while owners[place] >= 0:
                place = (place + step) % size
            owners[place] = shard
            places[shard] = (place + step) % size
            free -= 1
            if not free:
                break
    return owners


def place_on_shards(rows: DataFrame, keys: Sequence[str], shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """All rows and columns of ``rows`` plus ``slot`` (int) and ``shard`` (string), which replace columns so named.

    Rows with equal keys share a shard. Rows whose keys are all NULL are
    spread by their whole content, so that a common missing key fills no shard.
    """
    rows = rows.drop(*{"slot", "shard"} - set(keys))
    hashable = [F.col(f"`{c}`") for c, kind in rows.dtypes if "map<" not in kind and kind != "variant"]
    wanted = [F.col(f"`{c}`") for c in keys]
    code = F.when(F.coalesce(*[c.cast("string") for c in wanted]).isNull(), F.xxhash64(*hashable))
    placed = rows.withColumn("slot", F.pmod(code.otherwise(F.xxhash64(*wanted)), F.lit(size)).cast("int"))
    owners = F.split(F.lit(",".join(map(str, claim_slots(shards, size)))), ",")
    table = rows.sparkSession.range(1).select(F.posexplode(owners).alias("slot", "owner")).select(
        "slot", F.element_at(F.array(*map(F.lit, shards)), F.col("owner").cast("int") + 1).alias("shard"))
    return placed.drop(*{"shard"}).join(F.broadcast(table), "slot").select(*[
        F.col(f"`{c}`") for c in rows.columns if c not in ("slot", "shard")], "slot", "shard")
