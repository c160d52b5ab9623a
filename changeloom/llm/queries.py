"""Queries that run each corpus operator on a data directory with production settings.

The directory contains `documents`, `pages` and `embeddings` as `<table>.parquet`. Queries return
reports with counts and digests; the underlying operators return the texts, spans and IDs.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from changeloom.llm import chat, pii
from changeloom.llm.exact_dedup import find_exact_duplicates
from changeloom.llm.html_text import extract_main_text
from changeloom.llm.identifiers import IDENTIFIER_TYPES
from changeloom.llm.language import identify_languages, train_language_model
from changeloom.llm.mixing import plan_mix
from changeloom.llm.neighbours import nearest_neighbours
from changeloom.llm.packing import get_default_tokenizer_path, pack_documents
from changeloom.llm.sharding import assign_shards, build_uniform_topology, shard_for_key
from changeloom.llm.simhash import find_near_duplicates
from changeloom.llm.texts import extract_span_texts, text_or_empty, total

SOURCE_WEIGHTS, MAX_COPIES = (5, 2, 1), 3
SHINGLE_WORDS, MAX_DISTANCE = 3, 2
SEQUENCE_LENGTH = 1024
SHARDS = 16
NEIGHBOURS, QUERY_EVERY = 20, 20
FOLDS, HELD_OUT_FOLD = 4, 2


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_reference_sql(query: str) -> str:
    """Load the DuckDB reference implementation of `query` from this module's directory."""
    return Path(__file__).with_name(f"{query}.sql").read_text()


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then parse back and hash their turns and loss-span text."""
    segments = chat.format_segments(turns).withColumn(
        "turns", chat.parse_turns(col("formatted"))
    )
    loss_texts = transform(
        extract_span_texts(col("formatted"), col("loss_spans")), chat.unescape
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    parsed_segments = segments.select(
        "conv_id",
        "segment",
        size("turns").alias("turns"),
        array_join(lines, "").alias("lines"),
        array_join(loss_texts, "").alias("loss"),
        length("formatted").alias("chars"),
    )
    # Per-segment SHA-256 digests cannot be combined, so collect each conversation into one row.
    conversations = chat.collect_segments(parsed_segments).withColumn(
        "loss", array_join("segments.loss", "")
    )
    return conversations.select(
        "conv_id",
        total(col("segments.turns")).alias("n_turns"),
        sha2(array_join("segments.lines", ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        total(col("segments.chars")).alias("formatted_chars"),
    )


def find_pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's spans of identifiers and of terms that could disclose them."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    identifiers = F.filter("spans", lambda span: span["kind"] != pii.TERM)
    return pii.sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind.name) for kind in IDENTIFIER_TYPES),
        sha2(format_spans(identifiers), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(pii.TERM),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication, ignoring whitespace."""
    groups = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample from each document to match `SOURCE_WEIGHTS`."""
    plan = plan_mix(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, MAX_COPIES
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def find_embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours of each embedding whose ID is a multiple of `QUERY_EVERY`."""
    vectors = read_table(spark, data_dir, "embeddings")
    query_vectors = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    return nearest_neighbours(vectors, query_vectors, NEIGHBOURS)


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def get_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences."""
    return pack_with_checksums(read_table(spark, data_dir, "documents")).drop("ids")


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack documents with the default tokenizer and add a checksum of each piece's token IDs."""
    return pack_documents(docs, get_default_tokenizer_path(), SEQUENCE_LENGTH).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "doc_offset",
        "ids",
    )


def assign_document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, and report its shard after scaling out by one."""
    content = text_or_empty().cast("binary")
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    scaled_out_shard = shard_for_key(col("doc_id"), build_uniform_topology(SHARDS + 1))
    return assign_shards(doc_stats, build_uniform_topology(SHARDS)).withColumn(
        "grown_shard", scaled_out_shard
    )


def detect_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    model = train_language_model(docs.filter(~is_held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("language.lang").alias("lang_pred"),
        "language.score",
        array_join("language.mixture.lang", ",").alias("languages"),
    )


def find_near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
