import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from changeloom.llm.mixing import mix_documents, pivotal_sample, plan_mix
from changeloom.llm.queries import plan_source_mix
from tests.builders import collect_multiset, collect_dicts, make_df
from tests.llm.corpora import (
    with_conflicting_columns,
    documents,
    max_task_share,
    stored,
    words,
)


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes
        } | capped
        newly_capped = {
            source: 3 * size
            for source, size in sizes.items()
            if targets[source] > 3 * size
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


def assert_meets_targets(plan, docs):
    sizes = defaultdict(list)
    for source, text in docs:
        sizes[source].append(len(words(text)))
    targets = reference_targets(
        {name: sum(doc_sizes) for name, doc_sizes in sizes.items()}
    )
    sampled_sizes = Counter()
    assert len(plan) == len(docs)
    for row in plan:
        assert row["source_size"] == sum(sizes[row["source"]])
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert abs(row["copies"] - row["target"] / max(1, row["source_size"])) < 1
        sampled_sizes[row["source"]] += row["copies"] * row["size"]
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= max(sizes[source]) / 2 + 1e-6


def test_pivotal_sampling_preserves_weighted_sum_and_inclusion_probabilities():
    rng = np.random.default_rng(7)
    sizes = np.array([9, 5, 0, 5, 2, 1, 1])
    probabilities = [0.3, 0.9, 0.5, 1.0, 0.0, 0.6, 0.2]
    rounded = np.array(
        [
            pivotal_sample(sizes.tolist(), probabilities, rng.random(7))
            for _ in range(20_000)
        ]
    )
    assert (((rounded > 0) & (rounded < 1)).sum(axis=1) <= 1).all()
    assert rounded @ sizes == pytest.approx(sizes @ probabilities)
    assert rounded.mean(axis=0) == pytest.approx(probabilities, abs=0.015)


def test_deep_sampling_tree_meets_capped_targets_regardless_of_order_and_partitioning(
    spark,
):
    rng = random.Random(8)
    sources = rng.choices(
        ["Z", "a", "hot", "￿", "😀", None], [1, 6, 60, 12, 10, 5], k=600
    )
    rows = [
        (i, "w " * rng.randrange(30), None, source) for i, source in enumerate(sources)
    ]
    plan_df = plan_mix(documents(spark, rows), (5, 2, 1), fan_in=8)
    assert_meets_targets(
        collect_dicts(plan_df), [(source, text) for _, text, _, source in rows]
    )
    assert collect_multiset(plan_df) == collect_multiset(
        plan_mix(documents(spark, rows[::-1]).coalesce(1), (5, 2, 1), fan_in=8)
    )


def test_mix_upsamples_whole_rows_with_nulls_duplicates_and_conflicting_columns(
    spark, either_join
):
    rows = [(1, "a b", None, "x"), (1, "a b", None, "x"), (None, "a b", None, None)]
    rows += [(3, None, None, "x"), (4, "a b c d", None, "unlisted")]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "size copies row copy order target"
    )
    weights_df = make_df(spark, "source string, weight int", [("x", 4), (None, 1)])
    mixed_df = mix_documents(docs_df, weights_df)
    assert mixed_df.dtypes == docs_df.dtypes
    assert collect_multiset(mixed_df, "doc_id") == {(1,): 4, (3,): 2, (None,): 1}
    assert collect_multiset(mixed_df).keys() <= collect_multiset(docs_df).keys()


def test_sources_with_duplicate_rows_and_null_ids_meet_targets(
    spark, either_join, eight_tasks
):
    rows = [(1, "one row again", None, "a")] * 900 + [(2, "alone", None, "c")]
    rows += [(None, f"unnamed {i}", None, "b") for i in range(200)]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "twin rows number one place"
    )
    plan = collect_dicts(plan_mix(docs_df, (5, 2, 1)))
    assert_meets_targets(plan, [(source, text) for _, text, _, source in rows])
    mixed_df = mix_documents(docs_df, (5, 2, 1))
    expected_sources = ((row["source"],) for row in plan for _ in range(row["copies"]))
    assert collect_multiset(mixed_df, "source") == collect_multiset(expected_sources)
    assert collect_multiset(mixed_df, "text") == collect_multiset(
        mix_documents(documents(spark, rows[::-1]), (5, 2, 1)), "text"
    )
    assert max_task_share(mixed_df) < 0.3


@pytest.mark.parametrize(
    "texts", [[], [None, ""], ["w " * 500_000]], ids=["none", "empty", "long"]
)
def test_handles_empty_corpus_empty_texts_and_long_text(spark, texts):
    plan_df = plan_mix(documents(spark, enumerate(texts)), (5, 2, 1))
    assert collect_multiset(plan_df, "size * copies", "target") == collect_multiset(
        (len(words(text)),) * 2 for text in texts
    )


def test_source_mix_meets_targets_on_sample_data(spark, sample):
    docs = [(doc["source"], doc["text"]) for doc in stored(sample, "documents")]
    assert_meets_targets(collect_dicts(plan_source_mix(spark, sample)), docs)
