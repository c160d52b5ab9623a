"""Token ids for a batch of texts, exactly as the `tokenizers` library gives them.

Where the tokenizer allows it, the work is cut down in two ways. Each distinct word of a batch is
tokenized only once, and words in Latin script go through `tiktoken`, which applies the same merges
several times as fast.
"""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")

# Whether a character that starts with this byte is surely not white space. All white space beyond
# ASCII starts with one of the four bytes named.
_IS_NON_BLANK_BYTE = np.arange(256) > 0x20
_IS_NON_BLANK_BYTE[[0xC2, 0xE1, 0xE2, 0xE3]] = False

_TEXTS_PER_CALL = 1024

# How byte-level BPE splits a text before merging, and the bytes that its vocabulary spells with the
# characters from U+0100 on because they do not print.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
# A space and a word of characters that every version of Unicode classes alike.
_LATIN_WORD = r"^ [!-~\x{A1}-\x{24F}][\x00-\x{24F}]*$"
# A very long run of blanks overflows the stack of `tiktoken`, so longer words go to `tokenizers`.
_LATIN_WORD_BYTES = 1024


class BatchTokenizer:
    """The tokenizer that the JSON text `definition` describes. It never pads or truncates."""

    def __init__(self, definition: str):
        # A task has one core, so the library must not start a thread for every core it sees.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        parsed = json.loads(definition)
        self._by_word = _can_split_at_word_boundaries(parsed)
        self._latin = (
            _LatinWordBPE(parsed)
            if self._by_word and _is_merge_ordered_bpe(parsed)
            else None
        )

    def encode(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """The ids of each text as `ID_TYPE` bytes, no special tokens added. No text may be null."""
        texts = texts.cast(pa.large_string())
        if not self._by_word:
            return self._encode_each(texts)
        text_starts = _get_value_offsets(texts)
        content = texts.buffers()[2]
        data = np.frombuffer(content, np.uint8)[text_starts[0] : text_starts[-1]]
        spaces = np.flatnonzero(data[:-1] == 0x20)
        cuts = spaces[_IS_NON_BLANK_BYTE[data[1:][spaces]]] + text_starts[0]
        places = np.searchsorted(cuts, text_starts)
        words = _array_from_offsets(
            pa.large_string(), np.insert(cuts, places, text_starts), content
        )
        words = words.dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        first_words = places + np.arange(len(places))
        return _array_from_offsets(
            pa.large_binary(), _get_value_offsets(ids)[first_words], ids.buffers()[2]
        )

    def _encode_words(self, words: pa.Array) -> pa.LargeBinaryArray:
        if self._latin is None:
            return self._encode_each(words)
        is_latin = self._latin.can_encode(words)
        latin = words.filter(is_latin)
        others = words.filter(~is_latin)
        parts = self._latin.encode(latin), self._encode_each(others)
        places = (
            np.where(is_latin, is_latin.cumsum(), is_latin.sum() + (~is_latin).cumsum())
            - 1
        )
        return pa.concat_arrays(parts).take(places)

    def _encode_each(self, texts: pa.Array) -> pa.LargeBinaryArray:
        counts, ids = [0], [np.empty(0, ID_TYPE)]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            some = texts.slice(start, _TEXTS_PER_CALL).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                some, add_special_tokens=False
            )
            lists = [encoding.ids for encoding in encodings]
            counts += map(len, lists)
            ids.append(np.fromiter(chain.from_iterable(lists), ID_TYPE))
        starts = np.cumsum(counts, dtype=np.int64) * ID_TYPE.itemsize
        return _array_from_offsets(
            pa.large_binary(), starts, pa.py_buffer(np.concatenate(ids))
        )


class _LatinWordBPE:
    """A byte-level BPE model whose ids are the ranks of its merges, for words after a space."""

    def __init__(self, definition: dict):
        self._added = [token["content"] for token in definition["added_tokens"]]
        to_bytes = dict(enumerate(_UNPRINTABLE_BYTES, 0x100))
        ranks = {
            token.translate(to_bytes).encode("latin-1"): rank
            for token, rank in definition["model"]["vocab"].items()
            if token not in self._added
        }
        self._encoding = tiktoken.Encoding(
            "words", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def can_encode(self, words: pa.Array) -> np.ndarray:
        is_short = pc.less_equal(pc.binary_length(words), _LATIN_WORD_BYTES)
        chosen = pc.and_(is_short, pc.match_substring_regex(words, _LATIN_WORD))
        for content in self._added:
            chosen = pc.and_not(chosen, pc.match_substring(words, content))
        return chosen.to_numpy(zero_copy_only=False)

    def encode(self, words: pa.Array) -> pa.LargeBinaryArray:
        """Encode all `words` as one text, and part the ids again by the bytes that they cover."""
        starts = _get_value_offsets(words)
        joined = (
            str(words.buffers()[2][starts[0] : starts[-1]], "utf-8")
            if len(words)
            else ""
        )
        ids = self._encoding.encode_to_numpy(joined, disallowed_special=()).astype(
            ID_TYPE
        )
        first_ids = np.searchsorted(
            self._token_bytes[ids].cumsum(), starts - starts[0], "right"
        )
        return _array_from_offsets(
            pa.large_binary(), first_ids * ID_TYPE.itemsize, pa.py_buffer(ids)
        )


def _is_merge_ordered_bpe(definition: dict) -> bool:
    """Whether the model is plain BPE whose tokens are numbered in the order of their merges."""
    model = definition["model"]
    options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if model["type"] != "BPE" or any(map(model.get, options)):
        return False
    ids = [model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]]
    own = model["vocab"].keys() - {
        token["content"] for token in definition["added_tokens"]
    }
    return ids == sorted(set(ids)) and len(own) == 256 + len(ids)


def _can_split_at_word_boundaries(definition: dict) -> bool:
    """Whether cutting a text before the space that precedes a word leaves its ids as they are."""
    splitter = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in definition["added_tokens"]
        )
    )


def _get_value_offsets(values: pa.Array) -> np.ndarray:
    """Where each value of a large string or binary array starts, and where the last one ends."""
    return np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset
    )


def _array_from_offsets(
    kind: pa.DataType, starts: np.ndarray, content: pa.Buffer
) -> pa.Array:
    return pa.Array.from_buffers(
        kind, len(starts) - 1, [None, pa.py_buffer(starts), content]
    )
