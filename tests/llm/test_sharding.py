import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from changeloom.llm.queries import assign_document_shards
from changeloom.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_topology,
    shard_for_key,
    write_shards,
)
from changeloom.settings import SLICE_ROWS
from tests.builders import collect_multiset, collect_dicts
from tests.llm.corpora import (
    with_conflicting_columns,
    documents,
    max_task_share,
    uses_python_udf,
    stored,
)

NUM_KEYS = 60_000


def count_shard_moves(spark, before, after):
    assignments = spark.range(NUM_KEYS).select(
        shard_for_key(col("id"), before), shard_for_key(col("id"), after)
    )
    return collect_multiset(assignments.toDF("old", "new").filter("old != new"))


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_assigns_rows_by_shard_weight_with_contiguous_slots(spark):
    locations = [(0, "a", "x"), (1, "a", "x"), (2, "a", "y"), (9, "b", "x")]
    shards = [Shard(*location, weight) for weight, location in enumerate(locations, 1)]
    assigned = assign_shards(spark.range(NUM_KEYS), shards, "id")
    rows = collect_dicts(assigned)
    sizes = Counter(row["shard"] for row in rows)
    assert sizes == pytest.approx(
        {shard.number: NUM_KEYS * shard.weight / 10 for shard in shards}, rel=0.05
    )
    assert_contiguous_slots(rows)
    assert collect_multiset(assigned) == collect_multiset(
        assign_shards(spark.range(NUM_KEYS).repartition(3), shards[::-1], "id")
    )
    assert not uses_python_udf(assigned)


def test_adding_shard_in_new_region_only_moves_rows_to_that_shard(spark):
    moves = count_shard_moves(
        spark, build_uniform_topology(16), build_uniform_topology(17)
    )
    assert moves.keys() == {(old, 16) for old in range(16)}
    assert moves.total() == pytest.approx(NUM_KEYS / 17, rel=0.1)


def test_rows_only_move_to_subtrees_with_increased_weight(spark):
    before = build_uniform_topology(24)
    after = [
        replace(shard, weight=3) if shard.number == 9 else shard for shard in before
    ]
    moves = count_shard_moves(spark, before, after)
    assert moves
    for old, new in moves:
        level = next(
            name
            for name in ("region", "rack", "number")
            if getattr(before[old], name) != getattr(before[new], name)
        )
        assert getattr(before[new], level) == getattr(before[9], level)


def test_handles_nulls_duplicates_long_texts_and_conflicting_columns(spark, tmp_path):
    rows = [(None, None), (None, ""), (1, "a"), (1, "a"), (2, "long " * 400_000)]
    docs = with_conflicting_columns(
        documents(spark, rows), "shard slot row range order place start"
    )
    assigned = assign_shards(docs, build_uniform_topology(3))
    assert collect_multiset(assigned, "doc_id", "text", "range") == collect_multiset(
        (*row, "clutter") for row in rows
    )
    assert len(collect_multiset(assigned, "doc_id", "shard")) == 3
    write_shards(assigned, str(tmp_path / "shards"))
    assert_contiguous_slots(collect_dicts(spark.read.parquet(str(tmp_path / "shards"))))
    assert assign_shards(docs.limit(0), build_uniform_topology(3)).count() == 0
    with pytest.raises(ValueError):
        assign_shards(docs, [])


def test_slot_assignment_for_hot_key_is_spread_across_tasks(
    spark, configure, eight_tasks
):
    docs = spark.range(9000).selectExpr(
        "IF(id % 3 = 0, id, NULL) AS doc_id", "0 AS number"
    )
    unsliced = collect_multiset(assign_shards(docs, build_uniform_topology(4)))
    configure({SLICE_ROWS.name: 50})
    assigned = assign_shards(docs, build_uniform_topology(4))
    assert collect_multiset(assigned) == unsliced
    assert_contiguous_slots(collect_dicts(assigned))
    assert max_task_share(assigned) < 0.3
    assert not uses_python_udf(assigned)


def test_assign_document_shards_on_sample_data(spark, sample):
    rows = collect_dicts(assign_document_shards(spark, sample))
    assert collect_multiset(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in rows
    ) == collect_multiset(
        (doc["doc_id"], len(doc["text"].encode()) + 1, zlib.crc32(doc["text"].encode()))
        for doc in stored(sample, "documents")
    )
    assert {row["shard"] for row in rows} == set(range(16))
    assert {
        row["grown_shard"] for row in rows if row["grown_shard"] != row["shard"]
    } == {16}
    assert_contiguous_slots(rows)
