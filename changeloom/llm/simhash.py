"""Near-duplicate detection using SimHash, Hamming distance and connected components."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, struct, xxhash64
from xxhash import xxh64_intdigest

from changeloom.frames import get_latest_per_key, ensure_parallelism
from changeloom.llm.components import connected_components
from changeloom.llm.hamming import find_hamming_edges
from changeloom.llm.lookups import LookupTable
from changeloom.llm.texts import text_or_empty
from changeloom.sources.folders import materialize

_SEED = 42
_MAX_SHINGLES_PER_CHUNK = (1 << 16) - 1


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a signed long.

    ASCII letters are lower-cased and the text is split on whitespace. A bit is set if it is set in
    more than half of the shingles' XXH64 hashes, including duplicates. A text shorter than
    `shingle_words` words forms a single shingle. Null text or text with no words returns 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprint(text.as_py() or b"", shingle_words) for text in texts
        ]
        return pa.array(fingerprints, pa.int64())

    return arrow_udf(compute_fingerprints, "long")(text.cast("binary"))


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `docs`.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the
    smallest `doc_id` in the connected component. Texts with no words share fingerprint 0. Duplicate
    rows are preserved. Rows with a null `doc_id` still connect other rows, and `component_id` is
    null only if every ID in the component is null. Other columns are ignored, and empty input
    produces an empty result.
    """
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    fingerprints = ensure_parallelism(docs).select("doc_id", fingerprint)
    clustered = _assign_components(materialize(fingerprints), max_distance)
    return clustered.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each `find_near_duplicates` component.

    All input columns are preserved, regardless of name. Exactly one row per component is kept, even
    with null IDs or fully duplicated rows.
    """
    # IDs may not be unique, so use the ID and text hash as a composite key.
    key_cols = [col("doc_id"), xxhash64(text_or_empty()).alias("text_hash")]
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    fingerprints = ensure_parallelism(docs).select(*key_cols, fingerprint)
    duplicates = _assign_components(materialize(fingerprints), max_distance).filter(
        "component_size > 1"
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id")).alias("leads")
    duplicate_lookup = LookupTable(
        duplicates.select("doc_id", "text_hash", "root", is_canonical).distinct(),
        ["doc_id", "text_hash"],
    )
    flagged = duplicate_lookup.join_to(docs.select(*key_cols, struct("*").alias("row")))
    canonical_rows = get_latest_per_key(
        flagged.filter("leads"), ["root"], ["text_hash"]
    )
    return flagged.filter("leads IS NULL").union(canonical_rows).select("row.*")


def _assign_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add `component_id`, `component_size` and, for components with multiple rows, `root`.

    Fingerprints are deduplicated first, so exact duplicates add no cost to the Hamming search.
    """
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), count("*").alias("n")
        )
    )
    roots = connected_components(
        find_hamming_edges(distinct_fingerprints.select("fingerprint"), max_distance)
    )
    with_roots = distinct_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    components = with_roots.groupBy("root").agg(
        F.min("first").alias("component_id"), F.sum("n").alias("component_size")
    )
    duplicate_components = LookupTable(
        components.filter("component_size > 1"), ["root"]
    )
    members = duplicate_components.join_to(
        with_roots.select("fingerprint", "root"), "fingerprint", "inner"
    )
    return (
        LookupTable(members, ["fingerprint"])
        .join_to(fingerprints, "doc_id")
        .withColumn("component_id", coalesce("component_id", "doc_id"))
        .fillna({"component_size": 1})
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _MAX_SHINGLES_PER_CHUNK):
        bits = np.unpackbits(
            hashes[start : start + _MAX_SHINGLES_PER_CHUNK].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )
