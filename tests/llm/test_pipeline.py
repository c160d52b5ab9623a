import random

import pytest

import corpus_pipeline
from changeloom.sources.folders import materialize
from tests.builders import collect_multiset
from tests.llm.corpora import with_conflicting_columns, documents, generate_text

pytestmark = pytest.mark.usefixtures("tokenizers")


def test_each_stage_transforms_output_of_previous_stage(spark):
    rng = random.Random(15)
    long_text = generate_text(rng, 60_000)
    medium_text = generate_text(rng, 30, "ur")
    short_text = generate_text(rng, 10, "el")
    rows = [(1, None), (2, ""), (3, "1 2 3", "ka", "b")]
    rows += [(4, long_text, "ka", "b"), (5, long_text + " ka", None, "b")]
    rows += [
        (6, medium_text, "ur", "a"),
        (7, f" {medium_text}", "ur", "a"),
        (7, f" {medium_text}", "ur", "a"),
    ]
    rows += [(None, short_text, "el", None)]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "language digest fingerprint copies ids row"
    )
    expected = [
        [4, 5, 6, 7, 7, None],
        [4, 5, 7, None],
        [4, 7, None],
        [4, *[7, None] * 3],
    ]
    *document_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), expected_ids in zip(document_stages, expected, strict=True):
        output_df = materialize(stage(spark, docs_df, "unused"))
        assert output_df.dtypes == docs_df.dtypes, name
        assert collect_multiset(output_df, "doc_id") == collect_multiset(
            zip(expected_ids)
        ), name
        assert (
            collect_multiset(output_df).keys() <= collect_multiset(docs_df).keys()
        ), name
        docs_df = output_df
    assert collect_multiset(
        pack(spark, docs_df, "unused").filter("start = 0"), "doc_id"
    ) == collect_multiset(zip(expected[-1]))


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_packs_sample_data_into_full_sequences(spark, data_root):
    pieces_df = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    *full_sequences, (_, last_length) = sorted(
        collect_multiset(pieces_df.groupBy("sequence_id").sum("length"))
    )
    assert full_sequences == [
        (sequence_id, 1024) for sequence_id in range(len(full_sequences))
    ]
    assert len(full_sequences) > 100 and 0 < last_length <= 1024
