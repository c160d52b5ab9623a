"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import math
import random
import re

import pytest
from pyspark.sql.functions import col

from changeloom.llm.identifiers import find_identifier_spans
from changeloom.llm.pii import (
    RedactionPolicy,
    compute_disclosure_scores,
    sanitise,
    make_generaliser,
)
from changeloom.llm.queries import find_pii_spans
from tests.builders import collect_multiset, collect_dicts
from tests.llm.corpora import (
    with_conflicting_columns,
    documents,
    numbered,
    uses_python_udf,
    stored,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_terms = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(text)[::-1])
    ]
    return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def span_tuples(spans):
    return [(span["kind"], span["start"], span["end"]) for span in spans]


PII_TEXTS = [
    f"{verb} Zed Quorn of Ulm 89073 at zq@example.com"
    for verb in ("ask", "see", "meet")
]
BACKGROUND_TEXTS = ["ask, see or meet Zed of Bonn 89111 at home"] * 20


def test_identifier_spans_match_reference_rules(spark):
    rng = random.Random(4)
    fragments = [
        "a",
        "_",
        "@",
        ".",
        "b.c",
        "@d.e",
        "1",
        "256",
        "10.0.0.",
        "007",
        " ",
        "-",
        "+",
        "+49",
    ]
    fragments += ["(", "😀", "4111 1111 1111 1111", "12345678", "\n", "000000000000"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    rows = collect_dicts(
        numbered(spark, texts).withColumn("spans", find_identifier_spans(col("text")))
    )
    assert {
        span["kind"] for row in rows for span in row["spans"]
    } == REFERENCE_RULES.keys()
    for row in rows:
        assert span_tuples(row["spans"]) == reference_spans(row["text"]), row["text"]


def test_disclosure_is_mutual_information_over_information_content(spark):
    docs_df = numbered(spark, PII_TEXTS + BACKGROUND_TEXTS + ["Quorn"] * 3)
    rows = collect_dicts(
        compute_disclosure_scores(docs_df, RedactionPolicy(min_documents=3))
    )
    scores = {row["term"]: row["disclosure"] for row in rows}
    assert {row["entity"] for row in rows} == {"email:zq@example.com"}
    assert scores["ulm"] == pytest.approx(1)
    assert scores["quorn"] == pytest.approx(
        math.log(26 * 3 / (3 * 6)) / math.log(26 / 3)
    )
    assert (
        scores["zed"]
        == scores["89###"]
        == pytest.approx(math.log(26 / 23) / math.log(26 / 3))
    )
    assert "ask" not in scores


def test_generalises_or_redacts_quasi_identifiers(spark, either_join):
    policy = RedactionPolicy(
        generalise=make_generaliser({"ulm": "town", "bonn": "town", "quorn": "rarity"})
    )
    result_df = sanitise(numbered(spark, PII_TEXTS + BACKGROUND_TEXTS), policy)
    texts = dict(collect_multiset(result_df, "doc_id", "sanitised").keys())
    assert texts[0] == "ask Zed [REMOVED] of town 89### at [EMAIL]"
    assert [texts[doc_id] for doc_id in range(3, 23)] == BACKGROUND_TEXTS
    assert not uses_python_udf(result_df)


def test_redacts_one_off_name_near_identifier_but_keeps_distant_rare_word(spark):
    text = "Aardvarks" + " at home" * 5 + " ask {} at {}"
    result_df = sanitise(
        numbered(spark, [text.format("Quorn", "zq@example.com"), *BACKGROUND_TEXTS])
    )
    assert collect_multiset(result_df, "sanitised") == collect_multiset(
        zip([text.format("[REMOVED]", "[EMAIL]"), *BACKGROUND_TEXTS])
    )


def test_redacts_identifying_name_with_or_without_identifier_in_document(
    spark, either_join
):
    texts = ["Quorn", "Quorn" + " at home" * 6 + " 10.0.0.1"]
    result_df = sanitise(numbered(spark, texts + PII_TEXTS * 5 + BACKGROUND_TEXTS * 5))
    actual = dict(collect_multiset(result_df, "doc_id", "sanitised").keys())
    assert [actual[0], actual[1]] == [
        "[REMOVED]",
        "[REMOVED]" + " at home" * 6 + " [IP]",
    ]
    assert [actual[doc_id] for doc_id in range(17, 117)] == BACKGROUND_TEXTS * 5


@pytest.mark.parametrize(
    ("policy", "lone"),
    [
        (RedactionPolicy(), "Vexa or Aardvarks"),
        (RedactionPolicy(min_terms=1), "[REMOVED] or [REMOVED]"),
    ],
)
def test_corpus_wide_redaction_from_one_distinct_document_requires_min_terms(
    spark, policy, lone
):
    texts = ["meet Vexa Quorn", "Vexa or Aardvarks"]
    texts += ["ask Vexa Quorn at vq@example.com", "Aardvarks at 10.0.0.1"] * 10
    result_df = sanitise(numbered(spark, texts + BACKGROUND_TEXTS * 5), policy)
    assert collect_multiset(
        result_df.filter("doc_id < 2"), "doc_id", "sanitised"
    ) == collect_multiset([(0, "meet [REMOVED] [REMOVED]"), (1, lone)])


def test_scores_terms_that_repeatedly_cooccur_with_entity_at_any_distance(
    spark, either_join
):
    gap = " at home" * 6
    prefixes = [
        f"Quorn Vexa{gap} ask",
        f"Quorn Vexa Aardvarks{gap} see",
        f"Quorn{gap} Vexa",
    ]
    docs_df = numbered(
        spark, [f"{prefix} vq@example.com" for prefix in prefixes] + BACKGROUND_TEXTS
    )
    rows_by_term = {
        row["term"]: row for row in collect_dicts(compute_disclosure_scores(docs_df))
    }
    assert rows_by_term.keys() == {"quorn", "vexa", "at", "home", "ask", "see"}
    assert (
        rows_by_term["quorn"]["n_both"]
        == rows_by_term["vexa"]["n_both"]
        == rows_by_term["at"]["n_both"]
        == 3
    )
    expected = f"[REMOVED] [REMOVED] Aardvarks{gap} see [EMAIL]"
    assert collect_multiset(
        sanitise(docs_df).filter("doc_id = 1"), "sanitised"
    ) == collect_multiset([(expected,)])


def test_handles_nulls_duplicates_overlapping_spans_and_conflicting_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "é a@b.c"),
        (None, "é a@b.c"),
        (2, "x +4111 1111 1117 y"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "spans identifiers digest term replacements"
    )
    assert collect_multiset(
        sanitise(docs_df), "doc_id", "size(spans)", "sanitised"
    ) == collect_multiset(
        [(1, 0, ""), (2, 0, ""), (2, 4, "[REMOVED] [PHONE] [REMOVED]")]
        + [(None, 2, "[REMOVED] [EMAIL]")] * 2
    )
    assert sanitise(docs_df.limit(0)).count() == 0


def test_handles_long_character_runs_and_many_identifiers(spark):
    texts = [
        "a" * 300_000 + " @",
        "1 " * 100_000 + "9" * 300_000 + ".",
        "a@b" + ".c" * 50_000,
    ]
    texts.append(" ".join(f"to u{i}@example.com" for i in range(5000)))
    actual = collect_multiset(sanitise(numbered(spark, texts)), "doc_id", "sanitised")
    assert actual == collect_multiset(
        enumerate([*texts[:2], "[EMAIL]", " ".join(["[REMOVED] [EMAIL]"] * 5000)])
    )


def test_pii_spans_match_reference_on_sample_data(spark, sample):
    rows_by_doc = {
        row["doc_id"]: row for row in collect_dicts(find_pii_spans(spark, sample))
    }
    docs = stored(sample, "documents")
    assert len(rows_by_doc) == len(docs)
    for doc in docs:
        row, spans = rows_by_doc[doc["doc_id"]], reference_spans(doc["text"])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert (
            set(span_strings) <= set(row["spans"].split(","))
            if spans
            else row["spans"] == ""
        )
        for kind in REFERENCE_RULES:
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
