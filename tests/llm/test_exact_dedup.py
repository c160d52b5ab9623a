import random
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql.functions import col

from changeloom.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    misra_gries,
)
from changeloom.llm.queries import exact_copies, load_reference_sql
from tests.builders import collect_multiset, make_df
from tests.llm.corpora import (
    with_conflicting_columns,
    documents,
    max_task_share,
    numbered,
    uses_python_udf,
    words,
)


@pytest.mark.parametrize("counters", [1, 7])
def test_misra_gries_bounds_summary_size_and_undercount(spark, counters):
    rng = random.Random(5)
    items = sorted(int(rng.paretovariate(0.7)) for _ in range(3000))
    summary = dict(
        misra_gries(make_df(spark, "n long", zip(items)), col("n"), counters).collect()
    )
    assert len(summary) <= counters
    for item, count in Counter(items).items():
        assert count - len(items) / (counters + 1) <= summary.get(item, 0) <= count


@pytest.mark.parametrize("counters", [4, 1000])
def test_duplicate_groups_match_python_reference(spark, counters):
    rng = random.Random(6)
    separators = ["", " ", "\t\n", "\x0b\x0c\r", "\xa0"]
    texts = [
        f"a{rng.choice(separators)}{int(rng.paretovariate(0.6))}" for _ in range(600)
    ]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups["".join(words(text))].append((-len(text), doc_id))
    expected = [
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1])
        for group in groups.values()
        for _, doc_id in group
    ]
    docs_df = numbered(spark, texts)
    assert collect_multiset(
        find_exact_duplicates(docs_df, counters).drop("digest")
    ) == collect_multiset(expected)
    assert collect_multiset(
        drop_exact_duplicates(docs_df, counters), "doc_id"
    ) == collect_multiset((doc_id,) for doc_id, _, _, is_kept in expected if is_kept)


@pytest.mark.parametrize("counters", [0, 1000], ids=["shuffled", "heavy"])
def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(
    spark, counters
):
    long_text = "word " * 400_000
    rows = [
        (1, None),
        (2, " "),
        (None, "a"),
        (4, "a"),
        (4, "a"),
        (5, long_text),
        (6, long_text + "!"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "digest rank row winner copies place kept"
    )
    assert collect_multiset(
        find_exact_duplicates(docs_df, counters).drop("digest")
    ) == collect_multiset(
        [(1, 2, 2, False), (2, 2, 2, True), (5, 5, 1, True), (6, 6, 1, True)]
        + [(None, 4, 3, False), (4, 4, 3, True), (4, 4, 3, False)]
    )
    deduplicated_df = drop_exact_duplicates(docs_df, counters)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_multiset(deduplicated_df, "doc_id", "digest") == collect_multiset(
        (doc_id, "clutter") for doc_id in (2, 4, 5, 6)
    )
    assert not uses_python_udf(deduplicated_df)


def test_identical_rows_do_not_cause_partition_skew(spark, eight_tasks):
    docs_df = spark.range(0, 4000, 1, 8).selectExpr("7L AS doc_id", "'again' AS text")
    groups_df = find_exact_duplicates(docs_df)
    assert collect_multiset(groups_df.drop("digest")) == {
        (7, 7, 4000, True): 1,
        (7, 7, 4000, False): 3999,
    }
    assert max_task_share(groups_df) < 0.3


def test_handles_empty_corpus(spark):
    docs_df = numbered(spark, [])
    assert (
        find_exact_duplicates(docs_df).count()
        == drop_exact_duplicates(docs_df).count()
        == 0
    )


def test_exact_copies_matches_reference_sql(spark, sample):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = conn.execute(load_reference_sql("exact_copies")).fetchall()
    assert any(not is_kept for _, _, _, is_kept, _ in expected)
    assert collect_multiset(exact_copies(spark, sample)) == collect_multiset(expected)
