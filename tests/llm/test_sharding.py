from collections import Counter

import pytest
import xxhash

from spokehouse.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.builders import make_df, values


def test_lookup_table_is_filled_round_robin_in_shard_preference_order():
    size, table = 31, {}
    hashes = [
        [xxhash.xxh64_intdigest(str(shard).encode(), seed) for seed in (0, 1)]
        for shard in range(4)
    ]
    preferences = [
        [(a + step * (b % (size - 1) + 1)) % size for step in range(size)]
        for a, b in hashes
    ]
    for i in range(size):
        table[next(slot for slot in preferences[i % 4] if slot not in table)] = i % 4
    assert build_lookup_table(4, size) == [table[slot] for slot in range(size)]


def test_slots_are_distributed_evenly_or_by_weight():
    assert set(Counter(build_lookup_table(100)).values()) == {655, 656}
    assert Counter(build_lookup_table({3: 1, 8: 3}, 401)) == {3: 100, 8: 301}


def test_removing_a_shard_reassigns_few_slots():
    before = build_lookup_table(50)
    after = build_lookup_table(dict.fromkeys(set(range(50)) - {17}, 1))
    assert sum(
        old not in (new, 17) for old, new in zip(before, after, strict=True)
    ) < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "size"), [(0, 7), (3, 8), (11, 7), ({1: 0}, 7), (3, 2**31 - 1)]
)
def test_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_shard_assignment_depends_only_on_key_and_avoids_shuffle(spark, capsys):
    rows = [
        (1, "x" * 10**6, "old", 5),
        (1, None, None, None),
        (None, "", "old", 5),
        (None, "", "old", 5),
    ]
    sharded_df = assign_shards(
        make_df(spark, "doc_id long, text string, shard string, slot int", rows),
        7,
        table_size=101,
    )
    slot = int.from_bytes(xxhash.xxh64_digest(b"1", 42), signed=True) % 101
    table = build_lookup_table(7, 101)
    assert (
        values(sharded_df, "doc_id", "slot", "shard")
        == [(None, 42, table[42])] * 2 + [(1, slot, table[slot])] * 2
    )
    sharded_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


@pytest.mark.parametrize("count", [0, 4000])
def test_written_shards_contain_every_row_exactly_once(spark, tmp_path, count):
    manifest = write_shards(
        spark.range(count).toDF("doc_id"), str(tmp_path / "shards"), 4
    ).collect()
    assert sum(shard.rows for shard in manifest) == count
    assert all(900 < shard.rows < 1100 and shard.files == 1 for shard in manifest)
    assert values(
        spark.read.schema("doc_id long").parquet(str(tmp_path / "shards")), "doc_id"
    ) == list(range(count))
