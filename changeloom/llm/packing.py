"""Sequence packing: concatenate tokenized documents and split them into fixed-length sequences."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    repeat,
    sequence,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from changeloom.frames import ensure_parallelism
from changeloom.llm.prefix_sums import (
    to_global_offsets,
    add_local_offsets,
    local_offsets_schema,
)
from changeloom.llm.texts import replace_invalid_utf8, text_or_empty
from changeloom.llm.tokens import ID_TYPE, BatchTokenizer

_ID_BYTES = ID_TYPE.itemsize
_OFFSET_SUMS = {"doc_offset": "doc_tokens"}
# Approximate chunk size. Tokenization needs many times more memory than its input text.
_TEXT_BYTES_PER_CHUNK = 4 << 20


def get_default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE tokenizer under `$TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = 1024,
    separator_id: int = 0,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document segment in each sequence.

    Each document's token ids are followed by `separator_id`; null or empty text yields only the
    separator. Documents are packed in input order, so shuffle or sort `docs` first if order
    matters. Every sequence except the last is full.

    - `doc_id`, `doc_tokens`, `doc_offset`: the document's id, token count and global token offset.
      Duplicate rows and rows with a null `doc_id` are all packed; `doc_offset` distinguishes them.
    - `start`, `length`, `ids`: the segment's range in the document and its little-endian 32-bit ids.
    - `sequence_id`, `offset`: the segment's sequence and its position in that sequence.

    Invalid UTF-8 is replaced with U+FFFD, other columns are ignored, and empty input gives empty
    output. Each text is tokenized once, and only one total per partition is shuffled.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    separator = pa.scalar(separator_id.to_bytes(_ID_BYTES, "little"))

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in _iter_chunks(batches):
            tokenizer = tokenizer or BatchTokenizer(tokenizer_broadcast.value)
            ids = tokenizer.encode(batch["text"]).cast(pa.binary())
            ids = pc.binary_join_element_wise(ids, separator, b"")
            token_counts = pc.divide(pc.binary_length(ids), _ID_BYTES).cast(pa.int64())
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "doc_tokens": token_counts}
            )

    texts = ensure_parallelism(
        docs.select("doc_id", replace_invalid_utf8(text_or_empty()).alias("text"))
    )
    schema = (
        texts.select("doc_id").schema.add("ids", "binary").add("doc_tokens", "long")
    )
    tokenized_docs = texts.mapInArrow(
        lambda batches: add_local_offsets(tokenize(batches), _OFFSET_SUMS),
        local_offsets_schema(schema, _OFFSET_SUMS),
    )
    return _split_at_sequence_boundaries(
        to_global_offsets(tokenized_docs, _OFFSET_SUMS), sequence_length
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, `ids` and document `boundaries`.

    `ids` is padded to `sequence_length`, unless the number of tokens is a power of two.
    """
    sorted_segments = array_sort(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    num_tokens = col("n_tokens")
    pad_length = (
        when(bit_count(num_tokens) == 1, 0)
        .otherwise(sequence_length - num_tokens)
        .cast("int")
    )
    padding = unhex(repeat(lit(pad_id.to_bytes(_ID_BYTES, "little").hex()), pad_length))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        segments.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_segments.alias("parts"))
        .select(
            "sequence_id",
            "n_tokens",
            concat(token_ids, padding).alias("ids"),
            transform("parts", lambda segment: segment.dropFields("ids")).alias(
                "boundaries"
            ),
        )
    )


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_ids = (
            pc.binary_length(batch["text"]).to_numpy().cumsum() // _TEXT_BYTES_PER_CHUNK
        )
        _, starts, sizes = np.unique(chunk_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, sizes)


def _split_at_sequence_boundaries(
    docs_with_offsets: DataFrame, sequence_length: int
) -> DataFrame:
    def int_divide(dividend: Column, divisor: int) -> Column:
        return call_function("div", dividend.cast("long"), lit(divisor))

    # Using the length of `ids` in the generator makes Spark fetch it per document, not per segment.
    doc_start = col("doc_offset")
    doc_end = col("doc_offset") + int_divide(F.length("ids"), _ID_BYTES)
    sequence_ids = sequence(
        int_divide(doc_start, sequence_length), int_divide(doc_end - 1, sequence_length)
    )
    sequence_start = col("sequence_id") * sequence_length
    segment_start = greatest(doc_start, sequence_start)
    start = segment_start - doc_start
    length = least(doc_end, sequence_start + sequence_length) - segment_start
    ids = substring(
        "ids", (start * _ID_BYTES + 1).cast("int"), (length * _ID_BYTES).cast("int")
    )
    return docs_with_offsets.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        "doc_tokens",
        "doc_offset",
        start.alias("start"),
        length.alias("length"),
        ids.alias("ids"),
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
    )
