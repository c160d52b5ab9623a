import random
import re
from itertools import accumulate

from pyspark.sql.functions import col

from changeloom.llm.components import connected_components
from changeloom.llm.lookups import BROADCAST_BYTES, LookupTable
from changeloom.llm.prefix_sums import with_offsets
from changeloom.llm.texts import extract_span_texts, find_all, prefix_scan
from tests.builders import collect_multiset, collect_dicts, make_df
from tests.llm.corpora import numbered


def test_prefix_scan_computes_running_sums_for_varied_lengths(spark):
    arrays = [list(range(3, 3 + size)) for size in (*range(10), 16, 17, 1000)]
    df = make_df(spark, "items array<int>", zip(arrays))
    for row in collect_dicts(
        df.withColumn("sums", prefix_scan(col("items"), lambda a, b: a + b))
    ):
        assert row["sums"] == list(accumulate(row["items"]))


def test_span_matching_and_extraction_use_code_point_offsets(spark):
    rng = random.Random(1)
    texts = ["", "a", "b", "".join(rng.choices(["a", "😀", "é\n", "b" * 300], k=2000))]
    spans_df = numbered(spark, texts).withColumn(
        "spans", find_all(col("text"), "[b😀]+")
    )
    for row in collect_dicts(
        spans_df.withColumn("read", extract_span_texts(col("text"), col("spans")))
    ):
        expected = [
            (*match.span(), match[0]) for match in re.finditer("[b😀]+", row["text"])
        ]
        assert [tuple(span.values()) for span in row["spans"]] == expected
        assert row["read"] == [value for _, _, value in expected]


def test_offsets_accumulate_across_partitions_and_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    df = spark.range(100, numPartitions=5).filter("id NOT BETWEEN 20 AND 39")
    ids = [*range(20), *range(40, 100)]
    assert collect_multiset(with_offsets(df, {"before": "id"})) == collect_multiset(
        zip(ids, accumulate(ids, initial=0))
    )


def test_lookup_join_matches_null_keys(spark, either_join):
    lookup = LookupTable(
        make_df(spark, "key int, name string", [(1, "one"), (None, "none")]), ["key"]
    )
    df = make_df(spark, "id int, key int", [(0, 1), (1, 1), (2, None), (3, 2)])
    actual = collect_multiset(lookup.join_to(df, "id"), "id", "name")
    assert actual == collect_multiset(enumerate(["one", "one", "none", None]))


def test_large_lookup_join_spreads_hot_key_across_partitions(spark, configure):
    configure(
        {
            BROADCAST_BYTES.name: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    lookup = LookupTable(spark.range(5).toDF("key"), ["key"])
    joined_df = lookup.join_to(
        spark.range(8000).selectExpr("id", "id DIV 8000 AS key"), "id", "inner"
    )
    partition_sizes = collect_multiset(joined_df, "spark_partition_id()")
    assert partition_sizes.total() == 8000
    assert max(partition_sizes.values()) < 4000


def test_connected_components_on_shuffled_chain_and_star(spark):
    chain = random.Random(2).sample(range(-20, 20), 40)
    star = [(500, leaf) for leaf in range(100, 300)]
    edges = [*zip(chain, chain[1:]), *star, *star[:5], (700, 700), (None, 701)]
    assert collect_multiset(
        connected_components(make_df(spark, "a long, b long", edges))
    ) == collect_multiset(
        [(node, -20) for node in range(-19, 20)]
        + [(node, 100) for node in (*range(101, 300), 500)]
    )
