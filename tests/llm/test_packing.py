import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from changeloom.llm.packing import (
    assemble_sequences,
    get_default_tokenizer_path,
    pack_documents,
)
from changeloom.llm.queries import get_packed_pieces
from changeloom.llm.tokens import ID_TYPE, BatchTokenizer
from tests.builders import collect_dicts
from tests.llm.corpora import with_conflicting_columns, documents, numbered, stored

pytestmark = pytest.mark.usefixtures("tokenizers")


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, ID_TYPE).tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_tokenization_matches_full_text_tokenization(name):
    rng = random.Random(10)
    path = Path(get_default_tokenizer_path()).with_name(name)
    fragments = [
        *"   \n\t\r\x00\x1c\x85\xa0  　'.7éж語😀",
        "'s",
        "word",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)]
    reference_tokenizer = Tokenizer.from_file(str(path))
    batch_tokenizer = BatchTokenizer(path.read_text())
    actual = batch_tokenizer.encode(pa.array(["skipped", *texts]).slice(1)).to_pylist()
    for text, ids in zip(texts, actual, strict=True):
        assert (
            unpack_token_ids(ids)
            == reference_tokenizer.encode(text, add_special_tokens=False).ids
        ), repr(text)
    assert batch_tokenizer.encode(pa.array(["", ""])).to_pylist() == [b"", b""]


@pytest.mark.parametrize("run", ["\n", " ", "a"])
def test_tokenizes_over_a_million_repeated_characters(plain_ids, run):
    text = f"one two{run * 1_100_000}three"
    (ids,) = BatchTokenizer(Path(get_default_tokenizer_path()).read_text()).encode(
        pa.array([text])
    )
    assert [*unpack_token_ids(ids.as_py()), 0] == plain_ids(text)


def test_sequences_concatenate_documents_in_order(spark, plain_ids):
    rows = [
        (1, None),
        (2, ""),
        (None, "a b c"),
        (4, "same"),
        (4, "same"),
        (5, "long " * 100_000),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "ids start length offset doc_offset _part"
    )
    pieces_df = pack_documents(
        docs_df, get_default_tokenizer_path(), sequence_length=1000
    )
    sequences = collect_dicts(
        assemble_sequences(pieces_df, 1000, pad_id=7).orderBy("sequence_id")
    )
    expected_tokens = [token for _, text in rows for token in plain_ids(text)]
    padding = [7] * (-len(expected_tokens) % 1000)
    assert [
        token for row in sequences for token in unpack_token_ids(row["ids"])
    ] == expected_tokens + padding
    assert [piece["doc_id"] for piece in sequences[0]["boundaries"]] == [
        1,
        2,
        None,
        4,
        4,
        5,
    ]


def test_last_sequence_with_power_of_two_length_is_not_padded(spark):
    pieces_df = pack_documents(numbered(spark, [""] * 4), get_default_tokenizer_path())
    assert (
        unpack_token_ids(collect_dicts(assemble_sequences(pieces_df))[0]["ids"])
        == [0] * 4
    )


def test_handles_empty_corpus(spark):
    assert (
        pack_documents(numbered(spark, []), get_default_tokenizer_path()).count() == 0
    )


def test_packs_every_sample_token_exactly_once(spark, sample, plain_ids):
    tokens_by_doc = {
        doc["doc_id"]: plain_ids(doc["text"]) for doc in stored(sample, "documents")
    }
    position, packed_counts = 0, defaultdict(int)
    for piece in collect_dicts(
        get_packed_pieces(spark, sample).orderBy("sequence_id", "offset")
    ):
        token_ids, start, length = (
            tokens_by_doc[piece["doc_id"]],
            piece["start"],
            piece["length"],
        )
        assert (piece["sequence_id"], piece["offset"]) == divmod(position, 1024)
        assert 0 < length <= 1024 - piece["offset"]
        assert (start, piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(token_ids[start : start + length], ID_TYPE)
        )
        position += length
        packed_counts[piece["doc_id"]] += length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
