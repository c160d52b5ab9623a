"""Small test corpora. All texts, people and addresses are fictional."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Syllables of three synthetic languages.
SYLLABLES = {
    "ka": ["ka", "ki", "ko", "ta", "to", "na", "mi"],
    "ur": ["ur", "gol", "brum", "dru", "ug", "orz"],
    "el": ["él", "yse", "wy", "the", "sil", "fé"],
}


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from tuples. Missing trailing columns are null."""
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def numbered(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add dummy columns whose names collide with those used by the code under test."""
    return df.withColumns({name: lit("clutter") for name in names.split()})


def generate_text(rng: random.Random, num_words: int, lang: str = "ka") -> str:
    tokens = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def stored(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def max_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of `df`, as a measure of skew."""
    partition_ids = df.withColumn("_task", spark_partition_id()).toArrow()["_task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", executed_plan(df)))
