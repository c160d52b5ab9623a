import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from changeloom.llm.language import (
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from changeloom.llm.queries import detect_document_languages
from tests.builders import collect_multiset, collect_dicts
from tests.llm.corpora import (
    SYLLABLES,
    with_conflicting_columns,
    documents,
    numbered,
    generate_text,
    stored,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(11)
    rows = [
        (None, generate_text(rng, 200, lang), lang)
        for lang in [*SYLLABLES] * 5 + ["ka"] * 30
    ]
    unusable_rows = [(1, "unlabelled", None), (2, None, "xx"), (3, "123", "yy")]
    return train_language_model(documents(spark, rows + unusable_rows))


def predict_languages(spark, model, texts):
    rows = collect_dicts(
        identify_languages(numbered(spark, texts), model).orderBy("doc_id")
    )
    return [row["language"] for row in rows]


def test_mixture_matches_language_shares_of_full_text(spark, model):
    rng = random.Random(12)
    cases = [{"ur": 300}, {"ka": 30, "el": 70}, {"el": 20, "ka": 30, "ur": 50}]
    cases.append({"ka": 50_000, "ur": 150_000})
    texts = [
        " ".join(generate_text(rng, count, lang) for lang, count in word_counts.items())
        for word_counts in cases
    ]
    for word_counts, prediction in zip(cases, predict_languages(spark, model, texts)):
        shares = {
            lang: count / sum(word_counts.values())
            for lang, count in word_counts.items()
        }
        mixture = {
            component["lang"]: component["share"] for component in prediction["mixture"]
        }
        assert mixture == pytest.approx(shares, abs=0.03)
        assert prediction["lang"] == max(shares, key=shares.get)
        assert prediction["score"] == pytest.approx(max(shares.values()), abs=0.03)


def test_single_foreign_word_does_not_add_language_to_mixture(spark, model):
    (prediction,) = predict_languages(
        spark, model, [generate_text(random.Random(13), 300) + " brumgol"]
    )
    assert prediction["mixture"] == [{"lang": "ka", "share": 1.0}]


def test_handles_texts_without_letters_or_in_unknown_script(spark, model):
    *no_letters, unknown_script = predict_languages(
        spark, model, [None, "", " 12 ?! 😀", "Привет"]
    )
    assert model.languages == ("el", "ka", "ur")
    assert no_letters == [{"lang": "und", "score": 0, "mixture": []}] * 3
    assert unknown_script["score"] < 0.5


def test_words_in_unknown_languages_count_as_undetermined(spark, model):
    rng = random.Random(16)

    def generate_unknown_text(word_count, alphabet):
        return " ".join(
            "".join(rng.choices(alphabet, k=rng.randint(3, 9)))
            for _ in range(word_count)
        )

    alphabets = ["абвгдеклмнопрст", "山川日月人水火木", "cjpqvx"]
    unknown_texts = [generate_unknown_text(300, alphabet) for alphabet in alphabets]
    mixed_text = (
        f"{generate_text(rng, 120, 'ur')} {generate_unknown_text(180, 'αβγδεικλμνοπ')}"
    )
    *unknown_predictions, mixed_prediction = predict_languages(
        spark, model, [*unknown_texts, mixed_text]
    )
    for prediction in unknown_predictions:
        assert prediction["lang"] in model.languages and prediction["score"] == 0
        assert prediction["mixture"] == [{"lang": "und", "share": 1.0}]
    assert [component["lang"] for component in mixed_prediction["mixture"]] == [
        "und",
        "ur",
    ]
    assert (mixed_prediction["lang"], mixed_prediction["score"]) == (
        "ur",
        pytest.approx(0.4, abs=0.03),
    )
    filtered_df = drop_unidentified(
        numbered(spark, [*unknown_texts, mixed_text]), model
    )
    assert collect_multiset(filtered_df, "text") == collect_multiset([(mixed_text,)])


def test_filter_preserves_schema_and_identified_rows(spark, model):
    rows = [(None, "kakito nami"), (1, "BRUMGOL"), (1, "BRUMGOL")]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (2, None), (3, "42")]), "language score"
    )
    filtered_df = drop_unidentified(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_multiset(filtered_df, "doc_id", "text") == collect_multiset(rows)


def test_handles_empty_input_and_empty_training_set(spark):
    empty_model = train_language_model(numbered(spark, []))
    assert predict_languages(spark, empty_model, []) == []
    assert predict_languages(spark, empty_model, ["word"])[0]["lang"] == "und"


def test_held_out_accuracy_without_label_leakage(spark, sample, tmp_path):
    docs = stored(sample, "documents")
    expected = {
        doc["doc_id"]: doc["lang"] if any(map(str.isalpha, doc["text"])) else "und"
        for doc in docs
        if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2
    }
    masked_docs = [
        doc | {"lang": "hidden"} if doc["doc_id"] in expected else doc for doc in docs
    ]
    pq.write_table(pa.Table.from_pylist(masked_docs), tmp_path / "documents.parquet")
    rows = collect_dicts(detect_document_languages(spark, str(tmp_path)))
    predicted = {row["doc_id"]: row["lang_pred"] for row in rows if row["held_out"]}
    assert len(rows) == len(docs)
    assert all(0 <= row["score"] <= 1 and row["lang_pred"] != "hidden" for row in rows)
    assert predicted.keys() == expected.keys()
    assert len(predicted.items() & expected.items()) >= 0.95 * len(expected)
