"""Batch encoding of texts to token ids, using a ``tokenizers`` JSON definition."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from crashmart.llm.words import (
    TokenisedTexts,
    counts_to_offsets,
    from_raw_bytes,
    hash_each,
    to_raw_bytes,
)

_REMEMBERED_WORDS = 1_500_000
_REMEMBERED_BYTES = 64 << 20
_PROBE = " Two  words,\tit's\n\n12 3 … café ! "
# A separator that rarely occurs in text. Its id marks word boundaries in a concatenated batch.
_MARK = "\x01"
_RUN_WORDS = 512

# CLIP tokenizer preprocessing: lowercase the text and split at the end of each run of letters.
_CASELESS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_LETTER_RUNS = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def _splits_on_letter_runs(config: dict) -> bool:
    normalizers = (config.get("normalizer") or {}).get("normalizers")
    pre_tokenizers = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
    added_tokens = config.get("added_tokens", [])
    return (
        normalizers == _CASELESS
        and pre_tokenizers[:1] == [_LETTER_RUNS]
        and all(
            pre_tokenizer["type"] == "ByteLevel" for pre_tokenizer in pre_tokenizers[1:]
        )
        and not any(
            token["normalized"] or " " in token["content"] for token in added_tokens
        )
    )


def _normalise_for_encoding(texts: pa.Array, added_tokens: Sequence[bytes]) -> pa.Array:
    """Reduce distinct words while preserving letter runs: ``Word,`` becomes ``word ,``.

    Only ASCII letters followed by ASCII are changed, since no combining accent can attach to
    them. Added tokens are matched verbatim, so a batch that may contain one is left unchanged.
    """
    data, offsets = to_raw_bytes(texts)
    lowered = data.tobytes().lower()
    if any(token in lowered for token in added_tokens):
        return texts
    normalised = np.frombuffer(lowered, np.uint8).copy()
    before_non_ascii = np.flatnonzero(data[1:] >= 0x80)
    normalised[before_non_ascii] = data[before_non_ascii]
    is_letter = (normalised >= ord("a")) & (normalised <= ord("z"))
    is_punct_or_digit = (normalised > ord(" ")) & (normalised < ord("A"))
    split_points = np.flatnonzero(is_letter[:-1] & is_punct_or_digit[1:]) + 1
    spaced = np.insert(normalised, split_points, ord(" "))
    return from_raw_bytes(
        spaced, offsets + np.searchsorted(split_points, offsets)
    ).view(pa.large_string())


class _BinaryBuffer:
    """An append-only list of binary values that avoids a Python object per value."""

    def __init__(self) -> None:
        self._data = bytearray()
        self._bounds = array("q", [0])

    @property
    def nbytes(self) -> int:
        return len(self._data) + len(self._bounds) * self._bounds.itemsize

    def extend(self, values: pa.Array) -> None:
        data, offsets = to_raw_bytes(values)
        self._bounds.frombytes((offsets[1:] + len(self._data)).tobytes())
        self._data += data.data

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self._bounds) - 1, buffers
        ).take(indices)


class _WordCache:
    """A cache of token ``ids`` by word. Hash lookups are verified against the full word."""

    def __init__(self) -> None:
        self._words = _BinaryBuffer()
        self.ids = _BinaryBuffer()
        self._hashes = np.empty(0, np.uint64)
        self._places = np.empty(0, np.int32)

    def __len__(self) -> int:
        return len(self._places)

    @property
    def nbytes(self) -> int:
        return sum(
            part.nbytes for part in (self._words, self.ids, self._hashes, self._places)
        )

    def find(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return each word's index in ``ids``, or -1 on a cache miss."""
        if not len(self):
            return np.full(len(words), -1)
        indices = self._places.take(np.searchsorted(self._hashes, hashes), mode="clip")
        is_hit = pc.equal(self._words.take(indices), words.cast(pa.large_binary()))
        return np.where(is_hit.to_numpy(zero_copy_only=False), indices, -1)

    def add(self, words: pa.Array, hashes: np.ndarray, ids: pa.Array) -> np.ndarray:
        """Cache ``words``, which must be sorted by hash, and return their indices."""
        indices = len(self) + np.arange(len(words))
        insert_at = np.searchsorted(self._hashes, hashes)
        self._words.extend(words)
        self.ids.extend(ids)
        self._hashes = np.insert(self._hashes, insert_at, hashes)
        self._places = np.insert(self._places, insert_at, indices)
        return indices


class Encoder:
    """Encodes texts exactly as the tokenizer does, without special tokens.

    If the tokenizer drops whitespace, a text's ids are the concatenation of its words' ids.
    Words repeat heavily in a corpus, so each is then encoded once and kept in a bounded cache.
    """

    def __init__(self, definition: str) -> None:
        self._by_letter_run = _splits_on_letter_runs(json.loads(definition))
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = _WordCache()
        self.dtype = np.dtype(
            "<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        )
        # Spark tasks already use all cores.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        per_word, full_text = (
            to_raw_bytes(self._encode(texts))[0] for texts in (_PROBE.split(), [_PROBE])
        )
        self._by_word = np.array_equal(per_word, full_text)
        self._mark = self._ids(_MARK)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added = [token.content.encode().lower() for token in added_tokens]

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, self.dtype)

    def _encode(self, texts: Sequence[str]) -> pa.Array:
        typecode = self.dtype.char
        encoded = [
            array(typecode, encoding.ids).tobytes()
            for batch in batched(texts, 1024)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        return pa.array(encoded, pa.large_binary())

    def _encode_run(self, words: Sequence[str]) -> pa.Array:
        """Encode words as a single text to amortise the tokenizer's per-text overhead.

        Encode them individually if the separator id is ambiguous, e.g. when a word contains it.
        """
        if len(self._mark) == 1:
            ids = self._ids(f" {_MARK} ".join(words))
            separator_indices = np.flatnonzero(ids == self._mark[0])
            if len(separator_indices) == len(words) - 1:
                counts = np.diff(separator_indices, prepend=-1, append=len(ids)) - 1
                return from_raw_bytes(
                    np.delete(ids, separator_indices),
                    counts_to_offsets(counts) * ids.itemsize,
                )
        return self._encode(words)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        hashes = hash_each(words)
        order = np.argsort(hashes)
        words, hashes = words.take(order), hashes[order]
        indices = np.empty(len(words), np.int64)
        indices[order] = cached_indices = self._known.find(words, hashes)
        if len(misses := np.flatnonzero(cached_indices < 0)):
            words = words.take(misses)
            batches = batched(words.to_numpy(zero_copy_only=False), _RUN_WORDS)
            ids = pa.concat_arrays([self._encode_run(batch) for batch in batches])
            indices[order[misses]] = self._known.add(words, hashes[misses], ids)
        encoded = self._known.ids.take(indices)
        if (
            len(self._known) > _REMEMBERED_WORDS
            or self._known.nbytes > _REMEMBERED_BYTES
        ):
            self._known = _WordCache()
        return encoded

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        if self._by_word:
            words = TokenisedTexts.of(
                _normalise_for_encoding(texts, self._added)
                if self._by_letter_run
                else texts
            )
            data, offsets = to_raw_bytes(
                self._encode_words(words.distinct).take(words.codes)
            )
            offsets = offsets[words.bounds]
        else:
            data, offsets = to_raw_bytes(self._encode(texts.to_pylist()))
        return data.view(self.dtype), offsets // self.dtype.itemsize
