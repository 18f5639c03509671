"""Pack documents into training sequences so that similar ones share a context window.

Each document's token count vector is projected to a few dimensions using hashed signs. The
documents are range-sorted by their Hilbert curve index in that space, concatenated and split
into sequences. Only the final sequence can be short.
"""

from __future__ import annotations

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashmart.functions.expressions import aliased_columns
from crashmart.llm.frames import ROW_ID_EXPR, workspace
from crashmart.llm.hilbert import hilbert_keys
from crashmart.llm.optimize import sigmoid
from crashmart.llm.token_ids import Encoder
from crashmart.llm.words import (
    from_raw_bytes,
    text_udf_columns,
    to_raw_bytes,
    segment_sums,
)
from crashmart.operators.numbering import with_running_total
from crashmart.runtime.scratch import ScratchDir
from crashmart.runtime.session import default_settings

_DIMENSIONS, _BITS = 4, 15
# Duplicate rows are counted in runs of at most 2**_RUN_BITS consecutive row ids.
_RUN_BITS = 20
_MIXER = np.uint64(0x9E3779B97F4A7C15)
# Limit memory: the JVM and Python each hold several copies of a text batch and its similar-sized ids.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "3m"}


def compute_curve_keys(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each document's Hilbert curve key, which depends only on its own token ids."""
    # Pack each (document, token id) pair into one integer of the narrowest dtype that fits.
    id_bits = int(ids.max(initial=0)).bit_length()
    doc_keys = (
        np.arange(len(offsets), dtype=np.min_scalar_type(len(offsets) << id_bits))
        << id_bits
    )
    pairs, counts = np.unique(
        np.repeat(doc_keys[:-1], np.diff(offsets)) | ids, return_counts=True
    )
    starts = np.searchsorted(pairs, doc_keys)
    # Sublinear term frequency keeps a language's most common words from dominating.
    weights = 1 + np.log(counts, dtype=np.float32)
    norms = np.sqrt(np.maximum(segment_sums(weights * weights, starts), 1))

    hashes = (np.arange(1 << id_bits, dtype=np.uint64) + 1) * _MIXER
    hashes = (hashes ^ hashes >> np.uint64(32)) * _MIXER
    tokens = np.bitwise_and(pairs, len(hashes) - 1, out=counts)
    coords = []
    for axis in range(_DIMENSIONS):
        signs = (hashes >> np.uint64(63 - axis) & 1).astype(np.float32) * 2 - 1
        coords.append(segment_sums(weights * signs.take(tokens), starts) / norms)
    # Coordinates are roughly standard normal, so this approximate CDF spreads them uniformly.
    return hilbert_keys(sigmoid(1.7 * np.array(coords)) * ((1 << _BITS) - 1), _BITS)


def _tokenise(
    shared: Broadcast, end_id: int, texts: pa.Array
) -> dict[str, np.ndarray | pa.Array]:
    # Cache the encoder on the broadcast value so that a Python worker's tasks share one instance.
    if "encoder" not in shared.value:
        shared.value["encoder"] = Encoder(shared.value["definition"])
    ids, offsets = shared.value["encoder"].encode(texts)
    ids_with_eos = np.insert(ids, offsets[1:], end_id)
    offsets_with_eos = offsets + np.arange(len(offsets))
    return {
        "curve_key": compute_curve_keys(ids, offsets),
        "doc_tokens": np.diff(offsets_with_eos),
        "ids": from_raw_bytes(ids_with_eos, offsets_with_eos * ids.itemsize).cast(
            pa.binary()
        ),
    }


def _number_copies(rows: DataFrame) -> DataFrame:
    """Add a zero-based ``copy`` index per id and digest, splitting large groups across tasks."""
    key_expr = "concat_ws(':', string(doc_id), string(digest))"
    with_runs = rows.select(
        "*", *aliased_columns(same=key_expr, run=f"shiftright(row, {_RUN_BITS})")
    )
    offset_expr = "sum(count) OVER (PARTITION BY same ORDER BY run) - count AS before"
    run_offsets = (
        with_runs.groupBy("same", "run").count().selectExpr("same", "run", offset_expr)
    )
    index_in_run = "row_number() OVER (PARTITION BY same, run ORDER BY row) - 1"
    with_offsets = with_runs.join(
        run_offsets.filter("before > 0"), ["same", "run"], "left"
    )
    return with_offsets.selectExpr(
        *rows.columns, f"coalesce(before, 0) + {index_in_run} AS copy"
    )


def pack_by_hilbert_order(
    docs: DataFrame, tokenizer_file: str, end_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split them at sequence boundaries.

    Each output row is a piece: ``length`` of the ``doc_tokens`` ids of ``doc_id``, starting at
    ``start`` and placed at ``offset`` in ``sequence_id``. Its ``ids`` are little-endian uint32.

    A null or empty text yields only the end id, and a long one spans as many sequences as needed.
    Ties on the curve key are broken by ``doc_id``, nulls last. Duplicate rows, such as those from
    source mixing, get a zero-based ``copy`` index. Each index is a separate pass along the curve,
    which keeps copies of a document apart. Other columns are dropped, and an empty table gives
    no pieces.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    id_dtype = Encoder(definition).dtype
    id_bytes = id_dtype.itemsize
    tokenise = partial(
        _tokenise, spark.sparkContext.broadcast({"definition": definition}), end_id
    )
    columns = text_udf_columns(
        tokenise, "curve_key BIGINT, doc_tokens BIGINT, ids BINARY"
    )

    results_dir = ScratchDir(spark).until_exit()
    with workspace(spark) as scratch:
        encoded = docs.select("doc_id", "text").withColumns(columns).drop("text")
        key_columns = aliased_columns(digest="xxhash64(ids)", row=ROW_ID_EXPR)
        with default_settings(spark, _SMALL_BATCHES):
            encoded = results_dir.keep(encoded.select("*", *key_columns))
        metadata = scratch.keep(_number_copies(encoded.drop("ids")))
        order = ["copy", "curve_key", "doc_id", "digest"]
        layout = with_running_total(
            metadata, order, "doc_tokens", "stop", results_dir, one_task_bytes=0
        )

    @F.arrow_udf("binary")
    def cast_to_uint32(ids: pa.Array) -> pa.Array:
        data, offsets = to_raw_bytes(ids)
        uint32_ids = from_raw_bytes(
            data.view(id_dtype).astype("<u4"), offsets // id_bytes * 4
        )
        return uint32_ids.cast(pa.binary())

    sequence_range = (
        f"sequence(begin DIV {sequence_length}, (stop - 1) DIV {sequence_length})"
    )
    pieces = (
        encoded.select("row", "ids")
        .join(layout, "row")
        .selectExpr("*", "stop - doc_tokens AS begin")
        .selectExpr("*", f"explode({sequence_range}) AS sequence_id")
        .selectExpr("*", f"begin - sequence_id * {sequence_length} AS shift")
        .selectExpr("*", "greatest(shift, 0) AS offset", "greatest(-shift, 0) AS start")
        .selectExpr(
            "*", f"least(doc_tokens - start, {sequence_length} - offset) AS length"
        )
    )
    # explode() forces slicing before the UDF, so a piece doesn't carry its whole document to Python.
    slice_expr = (
        f"substring(ids, int(start) * {id_bytes} + 1, int(length) * {id_bytes})"
    )
    return pieces.selectExpr("*", f"explode(array({slice_expr})) AS own_ids").select(
        *(
            "doc_id",
            "copy",
            "start",
            "length",
            "doc_tokens",
            "sequence_id",
            "offset",
            "curve_key",
        ),
        cast_to_uint32("own_ids").alias("ids"),
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Concatenate the pieces of each ``sequence_id`` into padded ``ids`` and count ``n_tokens``."""
    sorted_pieces = "sort_array(collect_list(struct(offset, ids)))"
    concatenated = (
        f"aggregate({sorted_pieces}, X'', (so_far, piece) -> concat(so_far, piece.ids))"
    )
    padded = f"rpad({concatenated}, {4 * sequence_length}, X'{pad_id.to_bytes(4, 'little').hex()}')"
    return pieces.groupBy("sequence_id").agg(
        *aliased_columns(ids=padded, n_tokens="sum(length)")
    )
