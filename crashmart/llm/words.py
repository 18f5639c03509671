"""Texts as arrays of word codes, so that tasks touch each distinct word only once in Python."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

# Tasks work on about this much text at a time, or on one text if it is longer.
SLICE_BYTES = 4 << 20

# Keeps ASCII letters, in lower case, digits and all that is not ASCII. The rest becomes space.
_ALPHANUMERIC = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def slice_ranges(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Where the slices of texts with so many bytes each begin and end."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)) + 1
    return pairwise([0, *cuts, len(sizes)])


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive runs of whole texts, with null as the empty text."""
    for start, end in slice_ranges(pc.binary_length(texts).fill_null(0).to_numpy()):
        # A copy, since some Arrow kernels misread a string array whose bytes don't start at 0.
        yield texts.take(np.arange(start, end)).cast(pa.large_string()).fill_null("")


def text_udf_columns(
    measure: Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array]], schema: str
) -> dict[str, Column]:
    """The columns of ``schema``, which ``measure`` computes for a slice of ``text`` at a time."""
    declared = StructType.fromDDL(schema)
    fields = to_arrow_schema(declared)

    def over_slices(texts: pa.Array) -> pa.Array:
        parts = (
            pa.record_batch(dict(measure(part)), schema=fields)
            for part in slices(texts)
        )
        return pa.concat_arrays([part.to_struct_array() for part in parts])

    measured = F.arrow_udf(over_slices, declared)(F.col("text").cast("string"))
    return {name: measured[name] for name in declared.names}


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where runs of the given lengths begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each run of ``values``; 0 for an empty run."""
    totals = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    filled = np.flatnonzero(np.diff(bounds))
    totals[filled] = np.add.reduceat(values, bounds[filled], dtype=totals.dtype)
    return totals


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """``values`` cut into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def to_raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binary values in a row, and the bounds of each value."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_raw_bytes(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of ``raw_bytes``, as binary values."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def hash_each(values: pa.Array) -> np.ndarray:
    """An unsigned 64-bit hash of each string."""
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(values))


@dataclass(frozen=True)
class TokenisedTexts:
    """The words of several texts: text ``i`` reads ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenisedTexts:
        """Words as the runs between ASCII white space."""
        trimmed = pc.ascii_trim_whitespace(texts)
        lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = pc.dictionary_encode(lists.flatten())
        counts = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), counts_to_offsets(counts)
        )

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> TokenisedTexts:
        """Words with A to Z in lower case, which ASCII punctuation separates as well."""
        data, bounds = to_raw_bytes(texts)
        spaced = from_raw_bytes(data.tobytes().translate(_ALPHANUMERIC), bounds)
        return cls.of(spaced.view(pa.large_string()))

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def words_left(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.codes))

    def window_hashes(self, width: int) -> np.ndarray:
        """A 64-bit hash of the ``width`` words from each position on, or of all that are left."""
        words = hash_each(self.distinct)[self.codes]
        left = self.words_left
        hashes = np.zeros(len(words), np.uint64)
        for step in range(min(width, len(words))):
            factor = np.uint64(xxh3_64_intdigest(b"", seed=step) | 1)
            reach = len(words) - step
            hashes[:reach] += np.where(left[:reach] > step, words[step:] * factor, 0)
        return hashes
