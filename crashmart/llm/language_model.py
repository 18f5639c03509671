"""Train a hashed maximum-entropy language model on a corpus and use it to score texts.

A text is tokenised into ASCII-lowercased words plus one end-of-sequence (EOS) token. Tokens are
identified by 64-bit hash keys. The model predicts each token hierarchically from the full keys of
the three preceding tokens. It first predicts an outcome class: the most frequent tokens each have
their own class, and the rest are grouped by prefix. A tree then leads to every token in the group,
however rare, and to one slot for out-of-vocabulary tokens. Every level conditions on the history.

The vocabulary covers the whole corpus and stays in a DataFrame. Only its head (the most frequent
tokens), the trees and the weights are broadcast. Tail tokens get their tree position from a join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashmart.functions.expressions import literal, aliased_columns
from crashmart.llm import maxent, word_tree
from crashmart.llm.frames import materialize, get_shuffle_partitions, workspace
from crashmart.llm.maxent import (
    OUTCOMES,
    TEMPLATES,
    ascend,
    history_features,
    log10_probabilities,
    working_copy,
    zero_weights,
)
from crashmart.llm.word_tree import WordTree, node_feature_offsets, zero_fork_weights
from crashmart.llm.words import (
    SLICE_BYTES,
    TokenisedTexts,
    from_raw_bytes,
    hash_each,
    to_list_array,
    text_udf_columns,
    to_raw_bytes,
    slice_ranges,
    slices,
    segment_sums,
)
from crashmart.runtime.session import default_settings

Tables = list[np.ndarray]
Learner = Callable[["Head | Tail", np.ndarray, np.ndarray, pa.RecordBatch], None]

SMOOTHING = 0.5

_GROUPS = 128
_OWN_OUTCOMES = OUTCOMES - _GROUPS
_PRIOR_STIFFNESS = 10.0
_FORK_STIFFNESS = 2.0
_TOKENS_PER_WORKER = 2_000_000
_WEIGHT_PARTS = 64
_BATCHES_PER_RUN = 8
_HISTORY = max(map(max, TEMPLATES))
# By default Spark sends all of a task's texts to Python at once, and both sides retain that memory.
_TEXT_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}
_ENCODED = "size BIGINT, ranks BINARY, keys BINARY"
_RARE = "rare ARRAY<STRUCT<token: BIGINT, history: BINARY>>"
_CELL = f"coalesce(seen, 0) * {_GROUPS} + pmod(token, {_GROUPS})"


def _tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token keys, each token's index into them, and the text offsets.

    The EOS token is the empty string. The low bits of a key hold the token's group.
    """
    words = TokenisedTexts.of(pc.ascii_lower(texts))
    token_bytes = words.distinct.cast(pa.large_binary())
    token_bytes = pa.concat_arrays([token_bytes, pa.array([b""], pa.large_binary())])
    prefixes = pc.dictionary_encode(pc.binary_slice(token_bytes, 0, 2))
    groups = hash_each(prefixes.dictionary)[prefixes.indices.to_numpy()] % _GROUPS
    keys = (hash_each(token_bytes) // _GROUPS * _GROUPS + groups).view(np.int64)
    codes = np.insert(words.codes, words.bounds[1:], len(keys) - 1)
    return keys, codes, words.bounds + np.arange(len(words.bounds))


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch["text"]):
            keys, codes, _ = _tokenise(texts)
            yield pa.record_batch(
                {"token": keys, "seen": np.bincount(codes, minlength=len(keys))}
            )


@dataclass(frozen=True)
class Head:
    """The most frequent tokens in rank order, their counts, and each outcome's smoothed count.

    ``tree`` has one leaf per head token, followed by one leaf for each group's tail tokens.
    """

    tokens: np.ndarray
    counts: np.ndarray
    masses: np.ndarray
    tree: WordTree

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.tokens)

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's rank in the head, or -1 if it is absent."""
        return self._index.get_indexer(keys)

    def keys(self, ranks: np.ndarray) -> np.ndarray:
        """Return the key for each rank. The result for rank -1 is undefined."""
        return (
            self.tokens.take(ranks)
            if len(self.tokens)
            else np.zeros(len(ranks), np.int64)
        )


@dataclass(frozen=True)
class TailVocabulary:
    """The tokens outside the head. ``tree`` has one leaf per (count, group) cell.

    ``cells`` holds the cell IDs in leaf order, encoded as ``seen * _GROUPS + group``.
    """

    cells: np.ndarray
    tree: WordTree

    def events(
        self, cell: pa.Array, nth: pa.Array, history: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the features, leaf indices and within-leaf indices of tail tokens."""
        features = (
            to_raw_bytes(history)[0].view(np.uint32).reshape(-1, len(TEMPLATES)).T
        )
        return features, np.searchsorted(self.cells, cell.to_numpy()), nth.to_numpy()


def _rank_or_group(ranked_keys: np.ndarray, limit: int) -> np.ndarray:
    return np.concatenate(
        [np.arange(min(limit, len(ranked_keys))), limit + ranked_keys[limit:] % _GROUPS]
    )


def _encode(head: Head, texts: pa.Array) -> dict[str, pa.Array]:
    """Encode each text as its byte ``size``, token ``ranks`` and tail token ``keys``."""
    keys, codes, offsets = _tokenise(texts)
    ranks = head.ranks(keys).astype(np.int32).take(codes)
    tail_positions = np.flatnonzero(ranks < 0)
    tail_offsets = np.searchsorted(tail_positions, offsets)
    return {
        "size": pc.binary_length(texts),
        "ranks": from_raw_bytes(ranks, offsets * ranks.itemsize).cast(pa.binary()),
        "keys": from_raw_bytes(
            keys[codes[tail_positions]], tail_offsets * keys.itemsize
        ).cast(pa.binary()),
    }


class _TokenEvents:
    """Per-token model inputs for the ``upper`` levels and the head tree (``forks``).

    These inputs are many times larger than the texts, so they are built one chunk at a time.
    """

    def __init__(self, head: Head, encoded: pa.RecordBatch) -> None:
        ranks, byte_offsets = to_raw_bytes(encoded["ranks"])
        self.ranks = ranks.view(np.int32)
        self._head = head
        self.bounds = byte_offsets // self.ranks.itemsize
        self._rare = np.flatnonzero(self.ranks < 0)
        self._rare_keys = to_raw_bytes(encoded["keys"])[0].view(np.int64)

    @classmethod
    def in_slices(cls, head: Head, encoded: pa.RecordBatch) -> Iterator[_TokenEvents]:
        for start, end in slice_ranges(encoded["size"].to_numpy()):
            yield cls(head, encoded[start:end])

    def _runs(
        self, batch_tokens: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield token features, ranks and groups in chunks aligned to batch boundaries."""
        chunk_size = batch_tokens * _BATCHES_PER_RUN
        for start in range(0, len(self.ranks) or 1, chunk_size):
            context_start = max(start - _HISTORY, 0)
            end = min(start + chunk_size, len(self.ranks))
            ranks = self.ranks[context_start:end].astype(np.int64)
            keys = self._head.keys(ranks)
            tail_slice = slice(*np.searchsorted(self._rare, [context_start, end]))
            keys[self._rare[tail_slice] - context_start] = self._rare_keys[tail_slice]
            inner_offsets = self.bounds[
                slice(*np.searchsorted(self.bounds, [context_start + 1, end]))
            ]
            features = history_features(
                keys,
                np.concatenate([[context_start], inner_offsets, [end]]) - context_start,
            )
            chunk = slice(start - context_start, None)
            yield features[:, chunk], ranks[chunk], keys[chunk] & (_GROUPS - 1)

    def upper(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for features, ranks, groups in self._runs(maxent.BATCH_TOKENS):
            is_grouped = (ranks < 0) | (ranks >= _OWN_OUTCOMES)
            yield features, np.where(is_grouped, _OWN_OUTCOMES + groups, ranks)

    def forks(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for features, ranks, groups in self._runs(word_tree.BATCH_TOKENS):
            leaves = np.where(ranks < 0, len(self._head.tokens) + groups, ranks)
            yield node_feature_offsets(features), leaves, np.broadcast_to(
                0, leaves.shape
            )

    def rare(self) -> pa.Array:
        """Return each text's tail tokens with their history features."""
        chunks = self._runs(word_tree.BATCH_TOKENS)
        tail_features = np.concatenate(
            [
                node_feature_offsets(features).T[ranks < 0]
                for features, ranks, _ in chunks
            ]
        )
        offsets = (
            np.arange(len(tail_features) + 1) * len(TEMPLATES) * tail_features.itemsize
        )
        history = from_raw_bytes(tail_features.tobytes(), offsets).cast(pa.binary())
        batch = pa.record_batch({"token": self._rare_keys, "history": history})
        return to_list_array(
            batch.to_struct_array(), np.diff(np.searchsorted(self._rare, self.bounds))
        )


def _compute_partial_scores(
    model: Sequence[Broadcast], texts: pa.Array
) -> dict[str, np.ndarray | pa.Array]:
    """Return the score terms that need no vocabulary join, plus the tail tokens to look up."""
    head, upper_weights, node_weights = (broadcast.value for broadcast in model)
    events = _TokenEvents(head, pa.record_batch(_encode(head, texts)))
    score_outcomes = partial(log10_probabilities, upper_weights, head.masses)
    score_leaves = partial(head.tree.log10_probabilities, node_weights)
    log_probs = np.concatenate([score_outcomes(*chunk) for chunk in events.upper()])
    log_probs += np.concatenate([score_leaves(*chunk) for chunk in events.forks()])
    log_counts = np.append(np.log10(head.counts + SMOOTHING), 0)[events.ranks]
    return {
        "n_tokens": np.diff(events.bounds),
        "from_context": segment_sums(log_probs, events.bounds),
        "from_head": segment_sums(log_counts, events.bounds),
        "rare": events.rare(),
    }


@dataclass(frozen=True)
class _AlignedTable:
    """A weight table that deserialises as an aligned working copy, halving row lookup time."""

    table: np.ndarray

    def __reduce__(self) -> tuple[Callable, tuple[np.ndarray]]:
        return working_copy, (self.table,)


@contextmanager
def _scoped_broadcast(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast ``value`` and destroy the broadcast on exit to free executor memory."""
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    ``vocabulary`` holds each ``token``, its training count (``seen``) and its index (``nth``)
    among tokens with the same count and group. Weights are stored only in the broadcast
    ``tables``: one each for the upper levels, the head tree and the tail tree.
    """

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    head: Head
    tail: TailVocabulary
    tables: Sequence[Broadcast]

    @property
    def weights(self) -> Tables:
        """The upper-level and head tree weights, loaded into this process."""
        return [table.value for table in self.tables[:-1]]

    @property
    def tail_weights(self) -> Tables:
        """The tail tree weights, loaded into this process."""
        return [self.tables[-1].value]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and two scores for each input row.

        ``score`` is the model's log10 probability of the whole text, and ``base_score`` is the
        smoothed unigram baseline. A null or blank text is scored as a single EOS token. Rows
        with duplicate or null IDs are scored independently. Other columns are dropped.
        """
        spark = docs.sparkSession
        *head_tables, tail_table = self.tables
        tail_bc = spark.sparkContext.broadcast(self.tail)

        def score_tail_tokens(*columns: pa.Array) -> pa.Array:
            tail = tail_bc.value
            node_weights = tail_table.value
            return pa.array(
                tail.tree.log10_probabilities(node_weights, *tail.events(*columns))
            )

        schema = f"n_tokens BIGINT, from_context DOUBLE, from_head DOUBLE, {_RARE}"
        extra_columns = aliased_columns(
            n_rare="size(rare)", row="monotonically_increasing_id()"
        )
        with _scoped_broadcast(spark, self.head) as head_bc:
            columns = text_udf_columns(
                partial(_compute_partial_scores, [head_bc, *head_tables]), schema
            )
            partial_scores = (
                docs.select("doc_id", "text").withColumns(columns).drop("text")
            )
            with default_settings(spark, _TEXT_BATCHES):
                partial_scores = materialize(partial_scores.select("*", *extra_columns))
        for table in head_tables:
            table.unpersist()
        position_columns = aliased_columns(cell=_CELL, nth="coalesce(nth, 0)")
        tail_log_prob = F.arrow_udf(score_tail_tokens, "DOUBLE")(
            *position_columns, "history"
        )
        aggregations = aliased_columns(
            n_found="count(seen)",
            from_tail=f"sum(log10(seen + {SMOOTHING}D))",
            within_tail="sum(predicted)",
        )
        # Every frequent token is in the head, so this join has no hot keys.
        tail_scores = (
            partial_scores.selectExpr("row", "inline(rare)")
            .join(self.vocabulary.hint("merge"), "token", "left")
            .select("row", "seen", tail_log_prob.alias("predicted"))
            .groupBy("row")
            .agg(*aggregations)
        )
        unigram_mass = self.train_tokens + SMOOTHING * (self.distinct_tokens + 1)
        log_counts_sql = (
            f"from_head + coalesce(from_tail, 0) + n_unknown * log10({SMOOTHING})"
        )
        return (
            partial_scores.join(tail_scores, "row", "left")
            .selectExpr("*", "n_rare - coalesce(n_found, 0) AS n_unknown")
            .selectExpr(
                "doc_id",
                "n_tokens",
                "n_tokens - n_unknown AS n_known",
                f"{log_counts_sql} - n_tokens * log10({literal(unigram_mass)}) AS base_score",
                "from_context + coalesce(within_tail, 0) AS score",
            )
        )


def _index_tokens_by_cell(counts: DataFrame) -> DataFrame:
    """Index the tokens in each ``cell`` from 0, splitting the cell into key ranges for sorting."""
    bucketed = counts.selectExpr("*", f"{_CELL} AS cell", "token >> 58 AS span")
    offset_sql = "sum(count) OVER (PARTITION BY cell ORDER BY span) - count AS before"
    span_offsets = (
        bucketed.groupBy("cell", "span").count().selectExpr("cell", "span", offset_sql)
    )
    index_sql = (
        "before + row_number() OVER (PARTITION BY cell, span ORDER BY token) - 1 AS nth"
    )
    with_offsets = bucketed.join(span_offsets.hint("merge"), ["cell", "span"])
    return with_offsets.selectExpr("token", "seen", "cell", index_sql)


def _summarise_vocabulary(
    vocabulary: DataFrame, head_size: int
) -> tuple[int, int, Head, TailVocabulary]:
    """Return the total and distinct token counts, and the head and tail vocabularies."""
    table = vocabulary.groupBy("cell").count().toArrow().sort_by("cell")
    cells, sizes = (column.to_numpy() for column in table.columns)
    n_tokens = int(cells // _GROUPS @ sizes)
    n_distinct = int(sizes.sum())

    # Sort only the tokens frequent enough to qualify for the head. Each cell's highest indices
    # are selected first, so its remaining tokens are still indexed from 0.
    min_count = (
        cells[np.cumsum(sizes[::-1])[::-1] >= head_size].max(initial=0) // _GROUPS
    )
    frequent = vocabulary.where(f"seen >= {min_count}").select("token", "seen")
    frequent = frequent.orderBy(F.desc("seen"), F.desc("token")).limit(head_size)
    keys, counts = (column.to_numpy() for column in frequent.toArrow().columns)

    head_cell_indices = np.searchsorted(cells, counts * _GROUPS + keys % _GROUPS)
    sizes = sizes - np.bincount(head_cell_indices, minlength=len(cells))
    groups = np.arange(_GROUPS)
    cells = np.concatenate([groups, cells[sizes > 0]])
    sizes = np.concatenate([np.ones_like(groups), sizes[sizes > 0]])
    cell_masses = (cells // _GROUPS + SMOOTHING) * sizes
    tail = TailVocabulary(cells, WordTree.of(cells % _GROUPS, cell_masses, sizes))

    outcomes = _rank_or_group(keys, _OWN_OUTCOMES)
    outcomes = np.concatenate([outcomes, _OWN_OUTCOMES + groups])
    masses = np.concatenate(
        [counts + SMOOTHING, np.bincount(cells % _GROUPS, cell_masses)]
    )
    tree = WordTree.of(outcomes, masses, np.ones_like(outcomes))
    return (
        n_tokens,
        n_distinct,
        Head(keys, counts, np.bincount(outcomes, masses), tree),
        tail,
    )


def _extract_rare_tokens(
    head: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tail_tokens = pa.concat_arrays(
            [events.rare() for events in _TokenEvents.in_slices(head.value, batch)]
        )
        yield pa.record_batch({"lot": batch["lot"], "rare": tail_tokens})


def _repartition_for_training(rows: DataFrame, tokens: int, steps: int) -> DataFrame:
    """Repartition by the ``lot`` hash, deriving the partition count from the tokens per step."""
    max_partitions = get_shuffle_partitions(rows.sparkSession)
    n_partitions = (
        min(math.ceil(tokens / steps / _TOKENS_PER_WORKER), max_partitions) or 1
    )
    return rows.repartitionById(
        n_partitions, F.expr(f"int(pmod(lot DIV {steps}, {n_partitions}))")
    )


@contextmanager
def _encode_training_texts(
    texts: DataFrame, head: Broadcast, tokens: int, steps: int
) -> Iterator[DataFrame]:
    """Encode and repartition the texts once, and persist them to disk for all training passes."""
    columns = text_udf_columns(lambda batch: _encode(head.value, batch), _ENCODED)
    encoded = _repartition_for_training(
        texts.withColumns(columns).drop("text"), tokens, steps
    )
    try:
        with default_settings(texts.sparkSession, _TEXT_BATCHES):
            encoded.persist(StorageLevel.DISK_ONLY).count()
        yield encoded
    finally:
        encoded.unpersist()


def _train_upper_levels(
    head: Head, weights: np.ndarray, stiffness: np.ndarray, batch: pa.RecordBatch
) -> None:
    for events in _TokenEvents.in_slices(head, batch):
        for chunk in events.upper():
            ascend(weights, stiffness, head.masses, *chunk)


def _train_head_tree(
    head: Head, weights: np.ndarray, stiffness: np.ndarray, batch: pa.RecordBatch
) -> None:
    for events in _TokenEvents.in_slices(head, batch):
        for chunk in events.forks():
            head.tree.ascend(weights, stiffness, *chunk)


def _train_tail_tree(
    tail: TailVocabulary,
    weights: np.ndarray,
    stiffness: np.ndarray,
    batch: pa.RecordBatch,
) -> None:
    events = tail.events(batch["cell"], batch["nth"], batch["history"])
    tail.tree.ascend(weights, stiffness, *events)


def _local_update(
    model: Broadcast,
    prior: float,
    batches: Iterable[pa.RecordBatch],
    fixed: Sequence[Broadcast] = (),
) -> Iterator[pa.RecordBatch]:
    """Train a copy of the weights on one partition and yield the weight deltas by shard.

    ``fixed`` holds the training function's leading arguments, broadcast once for all steps.
    """
    # Python workers are reused, and Arrow's pool retains memory allocated by earlier tasks.
    pa.default_memory_pool().release_unused()
    train_fn, initial_weights = model.value
    weights = working_copy(initial_weights)
    stiffness = working_copy(np.broadcast_to(prior, initial_weights.shape))
    for batch in batches:
        train_fn(*(argument.value for argument in fixed), weights, stiffness, batch)
    for shard_id, (old, new, shard_stiffness) in enumerate(
        zip(*map(_split_weight_table, (initial_weights, weights, stiffness)))
    ):
        delta = (new - old).astype(np.float16)
        evidence = (shard_stiffness - prior).sum(axis=1)
        yield pa.record_batch(
            {
                "part": [shard_id],
                "change": [delta.tobytes()],
                "evidence": [evidence.tobytes()],
            }
        )


def _split_weight_table(table: np.ndarray) -> np.ndarray:
    """Return a view of the table with its rows split into ``_WEIGHT_PARTS`` shards."""
    return table.reshape(_WEIGHT_PARTS, -1, table.shape[-1])


def _average_updates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average each shard's deltas across tasks, weighted by each task's per-row evidence."""
    sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for shard_id, delta, evidence in zip(*batch.columns):
            evidence = np.frombuffer(evidence.as_buffer(), np.float32).reshape(-1, 1)
            delta = np.frombuffer(delta.as_buffer(), np.float16).reshape(
                len(evidence), -1
            )
            weighted_sum, total_evidence = sums.get(shard_id.as_py(), (0, 1e-9))
            sums[shard_id.as_py()] = (
                weighted_sum + delta * evidence,
                total_evidence + evidence,
            )
    for shard_id, (weighted_sum, total_evidence) in sums.items():
        delta = (weighted_sum / total_evidence).astype(np.float16)
        yield pa.record_batch({"part": [shard_id], "change": [delta.tobytes()]})


def _fit_weights(
    weights: np.ndarray,
    prior: float,
    train_fn: Learner,
    vocabulary_bc: Broadcast,
    partitioned_df: DataFrame,
    steps: int,
) -> Broadcast:
    """Train ``weights`` on ``partitioned_df``, assigning rows to steps by their ``lot`` hash.

    The weight tables have independent gradients, so they are trained sequentially and a task
    holds only one at a time. So does the driver, as the trained table is returned as a broadcast.
    """
    spark = partitioned_df.sparkSession
    for step in range(steps):
        model = spark.sparkContext.broadcast((train_fn, weights))
        update_fn = partial(
            _local_update, model, prior * (step + 1), fixed=[vocabulary_bc]
        )
        deltas = (
            partitioned_df.where(f"pmod(lot, {steps}) = {step}")
            .sortWithinPartitions("lot")
            .mapInArrow(update_fn, "part BIGINT, change BINARY, evidence BINARY")
            .repartition("part")
            .mapInArrow(_average_updates, "part BIGINT, change BINARY")
        )
        shards = _split_weight_table(weights)
        for shard_id, delta in deltas.collect():
            shards[shard_id] += np.frombuffer(delta, np.float16).reshape(
                shards[shard_id].shape
            )
        model.destroy()
    return spark.sparkContext.broadcast(_AlignedTable(weights))


def _choose_table_bits(tokens: int) -> int:
    """Size the hash table at about one row per 16 tokens, capping a task's weights at 64 MB."""
    return min(max((tokens // 16).bit_length(), 14), 16)


def train_language_model(
    docs: DataFrame,
    steps: int = 4,
    table_bits: int | None = None,
    head_size: int = 1 << 18,
) -> LanguageModel:
    """Train for one epoch over every token in ``docs``. Rows are not deduplicated.

    The documents are split into ``steps`` equal subsets. For each subset in turn, tasks take
    gradient steps from the shared weights, and a shuffle averages their deltas. Each feature
    template hashes to ``2**table_bits`` rows (at least 64), defaulting to 2**14 to 2**16 based on
    corpus size. ``head_size`` caps the broadcast vocabulary; rarer tokens are looked up with a
    join and train the tail tree in the same way. An empty corpus gives an empty vocabulary.
    """
    texts = docs.selectExpr("string(text) AS text", "xxhash64(doc_id, text) AS lot")
    spark = docs.sparkSession
    with workspace(spark) as scratch:
        partial_counts = texts.select("text").mapInArrow(
            _count_tokens, "token BIGINT, seen BIGINT"
        )
        with default_settings(spark, _TEXT_BATCHES):
            counts = scratch.keep(
                partial_counts.groupBy("token").agg(*aliased_columns(seen="sum(seen)"))
            )
        vocabulary = materialize(_index_tokens_by_cell(counts))
        n_tokens, n_distinct, head, tail = _summarise_vocabulary(vocabulary, head_size)

        bits = table_bits or _choose_table_bits(n_tokens)
        n_tail_tokens = n_tokens - int(head.counts.sum())
        with _scoped_broadcast(spark, head) as vocabulary_bc, _encode_training_texts(
            texts, vocabulary_bc, n_tokens, steps
        ) as encoded:
            fit_args = vocabulary_bc, encoded, steps
            upper_weights = _fit_weights(
                zero_weights(bits), _PRIOR_STIFFNESS, _train_upper_levels, *fit_args
            )
            head_weights = _fit_weights(
                zero_fork_weights(bits), _FORK_STIFFNESS, _train_head_tree, *fit_args
            )
            if n_tail_tokens:
                tail_events = (
                    encoded.mapInArrow(
                        partial(_extract_rare_tokens, vocabulary_bc),
                        f"lot BIGINT, {_RARE}",
                    )
                    .select("lot", F.posexplode("rare"))
                    .selectExpr("xxhash64(lot, pos) AS lot", "col.*")
                    .join(vocabulary.drop("cell").hint("merge"), "token")
                    .selectExpr("lot", f"{_CELL} AS cell", "nth", "history")
                )
                with default_settings(spark, _TEXT_BATCHES):
                    tail_df = scratch.keep(tail_events)

        if n_tail_tokens:
            with _scoped_broadcast(spark, tail) as vocabulary_bc:
                fit_args = (
                    vocabulary_bc,
                    _repartition_for_training(tail_df, n_tail_tokens, steps),
                    steps,
                )
                tail_weights = _fit_weights(
                    zero_fork_weights(bits),
                    _FORK_STIFFNESS,
                    _train_tail_tree,
                    *fit_args,
                )
        else:
            tail_weights = spark.sparkContext.broadcast(zero_fork_weights(bits))
    return LanguageModel(
        vocabulary,
        n_tokens,
        n_distinct,
        head,
        tail,
        (upper_weights, head_weights, tail_weights),
    )
