"""Test operators that decode text in Python against a synthetic document with invalid UTF-8."""

import pytest
from pyspark.sql.functions import lit

from changeloom.llm.html_text import extract_main_text
from changeloom.llm.language import drop_unidentified, train_language_model
from changeloom.llm.packing import get_default_tokenizer_path, pack_documents
from tests.builders import collect_multiset
from tests.llm.corpora import documents

INVALID_UTF8 = b"kakito \xff nami \xe2\x82"
DECODED_TEXT = INVALID_UTF8.decode(errors="replace")


@pytest.fixture
def docs(spark):
    return documents(spark, [(1, None, "ka")]).withColumn(
        "text", lit(INVALID_UTF8).cast("string")
    )


def test_language_filter_preserves_invalid_bytes(docs):
    filtered_df = drop_unidentified(docs, train_language_model(docs))
    assert collect_multiset(filtered_df, "lower(hex(text))") == collect_multiset(
        [(INVALID_UTF8.hex(),)]
    )


def test_html_extraction_decodes_with_replacement_characters(docs):
    pages_df = docs.selectExpr(
        "doc_id AS page_id", "'http://a.example/' AS url", "text AS html"
    )
    assert collect_multiset(extract_main_text(pages_df), "text") == collect_multiset(
        [(DECODED_TEXT,)]
    )


def test_packing_tokenizes_replacement_characters(spark, docs, tokenizers):
    expected_df = pack_documents(
        documents(spark, [(1, DECODED_TEXT)]), get_default_tokenizer_path()
    )
    assert collect_multiset(
        pack_documents(docs, get_default_tokenizer_path()), "hex(ids)"
    ) == collect_multiset(expected_df, "hex(ids)")
