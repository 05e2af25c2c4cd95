from collections import Counter

import pytest

from tabsift.llm.sharding import claim_slots, place_on_shards


def test_slots_are_even_and_barely_move():
    names = [f"s{i}" for i in range(10)]
    before, after = claim_slots(names, 4099), claim_slots(names[:-1], 4099)
    counts = Counter(before).values()
    assert max(counts) - min(counts) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.1 * len(before)


def test_wrong_tables_are_refused():
    for names, size in (([], 7), (["a", "a"], 7), (["a"], 8), (list("abcd"), 3)):
        with pytest.raises(ValueError):
            claim_slots(names, size)


def test_rows_are_placed_by_key(spark):
    rows = [(i % 500, f"text {i}", "old") for i in range(1000)] + [(None, f"text {i}", None) for i in range(300)]
    names = ["x", "y", "z"]
    placed = place_on_shards(spark.createDataFrame(rows, "id int, text string, shard string"), ["id"], names, 101)
    assert placed.columns == ["id", "text", "slot", "shard"]
    got, table = placed.collect(), claim_slots(names, 101)
    assert len(got) == len(rows) and all(r.shard == names[table[r.slot]] for r in got)
    assert len({(r.id, r.shard) for r in got if r.id is not None}) == 500
    assert min(Counter(r.shard for r in got if r.id is None).values()) > 50
    assert place_on_shards(placed.limit(0), ["id"], names).collect() == []
