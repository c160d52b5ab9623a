"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's full output and the data directory. All but
the last return document rows with their columns unchanged. Null text is treated as empty
throughout, other columns are nullable, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeloom.llm import queries
from changeloom.llm.exact_dedup import drop_exact_duplicates
from changeloom.llm.language import drop_unidentified, train_language_model
from changeloom.llm.mixing import mix_documents
from changeloom.llm.simhash import drop_near_duplicates
from changeloom.sources.folders import Folder, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the labelled documents and drop texts it cannot identify."""
    return drop_unidentified(docs, train_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, including fully identical rows."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights. Copies keep their id."""
    return mix_documents(docs, queries.SOURCE_WEIGHTS, queries.MAX_COPIES)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids from all rows, copies included, into sequences. Returns a row per segment."""
    return queries.pack_with_checksums(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the documents in `sf_dir`, materializing the output of each stage."""
    output_dir = Folder.scratch(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            docs = (output_dir / name).store(stage(spark, docs, sf_dir))
    return docs
