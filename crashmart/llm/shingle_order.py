"""Globally ordered shingle sets, vertically partitioned into fragments.

Shingles are 64-bit hashes of word n-grams. They are ordered from rare to frequent by the floor
of log2 of their document frequency, then by hash. A fragment is a contiguous range of that
order, and a segment is the subset of a text's shingles that falls in one fragment.

A corpus has about as many distinct shingles as words, so counting avoids one row per shingle.
Texts are hash-partitioned into blocks of a few megabytes. Each block sends its packed local
counts to the owner of each hash range and receives one byte per shingle. Even a shingle that
occurs in every text therefore costs its owner only one entry per block.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from crashmart.llm.words import (
    SLICE_BYTES,
    TokenisedTexts,
    counts_to_offsets,
    from_raw_bytes,
    to_list_array,
    to_raw_bytes,
    segment_sums,
)

# Fragment id for shingles unique to one text. They cannot match, so they are not emitted.
UNSHARED = 0
# Number of leading hash bits used to split each log2 frequency bucket into fragments.
_FRAGMENT_BITS = 2

_REQUEST_SCHEMA = "block BIGINT, owner BIGINT, keys BINARY, counts BINARY"
_RESPONSE_SCHEMA = "asker BIGINT, owner BIGINT, magnitudes BINARY"
_SEGMENT_SCHEMA = "node BIGINT, size BIGINT, fragment BIGINT, remaining BIGINT, shingles ARRAY<BIGINT>"


def _shingle_sets(
    block: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's node ids, each node's sorted distinct shingles, and their offsets."""
    node_rows = block.filter(pc.is_valid(block["node"]))
    text_rows = block.filter(pc.is_null(block["node"]))
    text_indices = pc.index_in(
        node_rows["row_key"], value_set=text_rows["row_key"].combine_chunks()
    )
    words = TokenisedTexts.of(
        pc.ascii_lower(text_rows["text"].take(text_indices).combine_chunks())
    )

    is_complete = words.words_left >= np.minimum(
        np.repeat(words.counts, words.counts), width
    )
    shingles = words.window_hashes(width)[is_complete]
    offsets = counts_to_offsets(segment_sums(is_complete, words.bounds))
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return (
        node_rows["node"].to_numpy(),
        shingles[is_first[:-1]],
        counts_to_offsets(segment_sums(is_first[:-1], offsets)),
    )


def _frequency_keys(shingles: np.ndarray, n_owners: int) -> np.ndarray:
    """Pack the owner id and low 32 hash bits. Collisions inflate frequencies but lose no matches."""
    owner = ((shingles >> np.uint64(32)) * np.uint64(n_owners)) >> np.uint64(32)
    return (owner << np.uint64(32) | shingles & np.uint64(0xFFFFFFFF)).view(np.int64)


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return from_raw_bytes(values, offsets * values.itemsize).cast(pa.binary())


def _build_frequency_requests(block: pa.Table, width: int, n_owners: int) -> pa.Table:
    _, shingles, _ = _shingle_sets(block, width)
    keys, counts = np.unique(_frequency_keys(shingles, n_owners), return_counts=True)
    owner_ids, sizes = np.unique(keys >> 32, return_counts=True)
    return pa.table(
        {
            "block": np.full(len(owner_ids), block["block"][0].as_py()),
            "owner": owner_ids,
            "keys": _to_binary_array(keys.astype(np.uint32), counts_to_offsets(sizes)),
            "counts": _to_binary_array(
                np.minimum(counts, 255).astype(np.uint8), counts_to_offsets(sizes)
            ),
        }
    )


def _build_frequency_responses(requests: pa.Table) -> pa.Table:
    keys, _ = to_raw_bytes(requests["keys"].combine_chunks())
    counts, offsets = to_raw_bytes(requests["counts"].combine_chunks())
    _, inverse = np.unique(keys.view(np.uint32), return_inverse=True)
    magnitudes = np.log2(np.bincount(inverse, counts)).astype(np.uint8)[inverse]
    payloads = _to_binary_array(magnitudes, offsets)
    return pa.table(
        {"asker": requests["block"], "owner": requests["owner"], "magnitudes": payloads}
    )


def _build_segments(
    block: pa.Table, responses: pa.Table, width: int, n_owners: int, percent: int
) -> pa.Table:
    nodes, shingles, offsets = _shingle_sets(block, width)
    _, inverse = np.unique(_frequency_keys(shingles, n_owners), return_inverse=True)
    payload = b"".join(responses.sort_by("owner")["magnitudes"].to_pylist())
    magnitudes = np.frombuffer(payload, np.uint8)[inverse]

    sizes = np.diff(offsets)
    n_shared = segment_sums(magnitudes > 0, offsets)
    n_emitted = np.where(100 * n_shared >= percent * sizes, n_shared, 0)
    emit_mask = (magnitudes > 0) & np.repeat(n_emitted > 0, sizes)
    shingles = shingles[emit_mask]
    text_indices = np.repeat(np.arange(len(nodes)), n_emitted)
    hash_prefixes = (shingles >> np.uint64(64 - _FRAGMENT_BITS)).view(np.int64)
    segment_keys = (
        text_indices << 16
        | magnitudes[emit_mask].astype(np.int64) << _FRAGMENT_BITS
        | hash_prefixes
    )

    order = np.argsort(segment_keys, kind="stable")
    segment_keys, lengths = np.unique(segment_keys, return_counts=True)
    node_indices = segment_keys >> 16
    remaining = (
        counts_to_offsets(n_emitted)[node_indices + 1] - counts_to_offsets(lengths)[:-1]
    )
    return pa.table(
        {
            "node": np.concatenate([nodes, nodes[node_indices]]),
            "size": np.concatenate([sizes, sizes[node_indices]]),
            "fragment": np.concatenate(
                [np.full(len(nodes), UNSHARED), segment_keys & 0xFFFF]
            ),
            "remaining": np.concatenate([sizes, remaining]),
            "shingles": to_list_array(
                shingles[order].view(np.int64), np.pad(lengths, (len(nodes), 0))
            ),
        }
    )


def vertical_segments(
    rows: DataFrame, nodes: DataFrame, total_bytes: int, width: int, percent: int
) -> DataFrame:
    """Build segments for the ``rows`` (``row_key``, ``text``) that have a ``node`` in ``nodes``.

    Each segment has its ``node``, the ``size`` of the full shingle set, its ``fragment``, its
    ordered ``shingles``, and the number of shingles ``remaining`` in the set from the segment's
    start. Every node has a row for the ``UNSHARED`` fragment. That is its only row if less than
    ``percent`` of its shingles occur in other texts, since it cannot reach that similarity.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(total_bytes / SLICE_BYTES), parallelism)
    n_owners = max(n_blocks // 2, parallelism)

    def build_block_requests(block: pa.Table) -> pa.Table:
        return _build_frequency_requests(block, width, n_owners)

    def build_block_segments(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_segments(block, responses, width, n_owners, percent)

    by_block = (
        rows.select("row_key", "text")
        .unionByName(nodes.select("row_key", "node"), allowMissingColumns=True)
        .selectExpr("*", f"pmod(xxhash64(row_key), {n_blocks}) AS block")
        .groupBy("block")
    )
    requests = by_block.applyInArrow(build_block_requests, _REQUEST_SCHEMA)
    responses = requests.groupBy("owner").applyInArrow(
        _build_frequency_responses, _RESPONSE_SCHEMA
    )
    return by_block.cogroup(responses.groupBy("asker")).applyInArrow(
        build_block_segments, _SEGMENT_SCHEMA
    )
