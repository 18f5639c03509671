"""Mix sources in target proportions into shards of fixed-length word blocks.

Each source's documents are concatenated in pseudorandom order and split into blocks. Every
shard gets multinomial counts of blocks per source. A source's blocks are sampled through a keyed
permutation of their indexes, reshuffled each epoch, and are joined by index.

Planning scans the texts once to count words and never shuffles them. All randomness comes from
hashes of the data and the seed, so reruns and task retries are deterministic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from crashmart.functions.expressions import literal, aliased_columns
from crashmart.llm.frames import (
    ROW_ID_EXPR,
    WORD_PATTERN,
    materialize,
    deduplicate_by_key,
    select_rows_by_key,
    row_key,
    workspace,
)
from crashmart.operators.joins import join_lookup, salted_join
from crashmart.operators.numbering import with_running_total
from crashmart.runtime.scratch import ScratchDir

_ROW_KEY = row_key("text", "source")
# Non-null key that sorts sources by code point, with the null source last.
_SOURCE_KEY = "coalesce(concat('0', source), '1')"
_TICKETS_PER_ROW = 4096


def permute_index(index: str, size: str, key: str) -> str:
    """Build SQL that maps ``index`` through a pseudorandom permutation of ``0 .. size - 1``.

    This is the swap-or-not shuffle of Hoang, Morris and Rogaway (2012). It works for any size,
    and needs neither a sort nor a lookup table.
    """
    rounds = f"sequence(1, 8 + 2 * int(log2({size})))"
    pivots = (
        f"transform({rounds}, step -> shiftrightunsigned(xxhash64({key}, step), 1))"
    )
    partner = f"pmod(mirror - x, {size})"
    swap = f"if(xxhash64(mirror, greatest(x, {partner})) < 0, {partner}, x)"
    return f"aggregate({pivots}, bigint({index}), (x, mirror) -> {swap})"


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for mixing ``docs``.

    ``layout`` has one row per document. Each row of ``spans`` maps ``n_words`` words of a
    document, starting at ``first_word``, to position ``offset`` in block ``slot`` of
    ``shard``.
    """

    docs: DataFrame
    layout: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, source size and target, and sampled words ``taken``."""
        sampled_words = self.spans.groupBy("stream_end", "size").agg(
            *aliased_columns(taken="sum(n_words)")
        )
        return self.layout.join(
            sampled_words, ["stream_end", "size"], "left"
        ).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the mix as whole documents, one copy each time the middle word is sampled."""
        midpoint_spans = self.spans.filter(
            "size DIV 2 BETWEEN first_word AND first_word + n_words - 1"
        )
        copy_counts = midpoint_spans.groupBy("row_key").agg(
            *aliased_columns(copies="count(*)")
        )
        return select_rows_by_key(self.docs, _ROW_KEY, self.layout, copy_counts)

    def blocks(self) -> DataFrame:
        """Return one row per block, with its ``shard``, ``slot``, ``source`` and ``words``."""
        span_expr = "struct(shard, slot, offset, first_word, n_words)"
        doc_spans = self.spans.groupBy("row_key", "stream_end").agg(
            *aliased_columns(cuts=f"collect_list({span_expr})")
        )
        texts = self.docs.selectExpr(f"{_ROW_KEY} AS row_key", "source", "text")
        pieces = (
            salted_join(
                materialize(doc_spans),
                deduplicate_by_key(texts, self.layout),
                ["row_key"],
                "stream_end",
            )
            .selectExpr(
                "source",
                "cuts",
                f"regexp_extract_all(text, {WORD_PATTERN}, 0) AS words",
            )
            .selectExpr("source", "words", "inline(cuts)")
            .selectExpr("*", "slice(words, int(first_word) + 1, int(n_words)) AS piece")
        )
        words_expr = "flatten(sort_array(collect_list(struct(offset, piece))).piece)"
        return pieces.groupBy("shard", "slot", "source").agg(
            *aliased_columns(words=words_expr)
        )


def _allocate_word_budget(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's cap."""
    cap = f"{max_epochs} * source_size"
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = f"{cap} <= {literal(scale)} * weight"
        total_words, n_capped, capped_words, uncapped_weight = sources.selectExpr(
            "sum(source_size)",
            f"count_if({is_capped})",
            f"sum(if({is_capped}, {cap}, 0))",
            f"sum(if({is_capped}, 0, weight))",
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.selectExpr(
                "*", f"least({cap}, {literal(scale)} * weight) AS target"
            )
        scale = (budget * total_words - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def _sample_blocks(
    sources: DataFrame,
    block_words: int,
    shard_blocks: int,
    seed: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Assign each shard slot a source ``block`` and the ``length`` to read from it.

    A source gets one draw per block in its quota, and the draws are randomly assigned to slots.
    Counts per shard are then multinomial, conditional on every source meeting its target.
    """

    def block_count_expr(words: str) -> str:
        return f"(({words}) + {block_words - 1}) DIV {block_words}"

    draws_expr = (
        f"quota DIV source_size * n_blocks + {block_count_expr('quota % source_size')}"
    )
    quotas = scratch.keep(
        sources.selectExpr(
            "source_key", "source_size", "bigint(round(target)) AS quota"
        )
        .filter("quota > 0")
        .select("*", *aliased_columns(n_blocks=block_count_expr("source_size")))
        .select("*", *aliased_columns(draws=draws_expr))
    )
    total_draws = quotas.selectExpr("coalesce(sum(draws), 1)").first()[0]
    quotas = scratch.keep(
        with_running_total(quotas, ["source_key"], "draws", "last_draw", scratch)
    )

    # Explode draw ids in two steps to spread a large source across many tasks.
    chunk_starts = f"explode(sequence(last_draw - draws, last_draw - 1, {_TICKETS_PER_ROW})) AS first"
    draw_ids = (
        f"explode(sequence(first, least(first + {_TICKETS_PER_ROW}, last_draw) - 1))"
    )
    assignments = (
        quotas.selectExpr("*", chunk_starts)
        .repartition("first")
        .select("*", *aliased_columns(ticket=draw_ids))
        .select(
            "*",
            *aliased_columns(
                seat=permute_index("ticket", f"{total_draws}L", str(seed))
            ),
        )
    )
    counts = assignments.groupBy(
        *quotas.columns, *aliased_columns(shard=f"seat DIV {shard_blocks}")
    ).agg(
        *aliased_columns(
            drawn="count(*)", slots=f"sort_array(collect_list(seat % {shard_blocks}))"
        )
    )
    counts = with_running_total(
        scratch.keep(counts),
        ["source_key", "shard"],
        "drawn",
        "so_far",
        scratch,
        one_task_bytes=0,
    )

    # A source's partial block comes last in each epoch, so every draw's word offset is known.
    full_blocks = f"(source_size DIV {block_words})"
    permuted_block = permute_index("turn", full_blocks, f"{seed}, source_key, epoch")
    return (
        counts.selectExpr("*", "posexplode(slots) AS (nth, slot)")
        .selectExpr("*", "so_far - drawn + nth - (last_draw - draws) AS draw")
        .selectExpr("*", "draw DIV n_blocks AS epoch", "draw % n_blocks AS turn")
        .selectExpr(
            "source_key",
            "shard",
            "slot",
            "epoch",
            f"if(turn < {full_blocks}, {permuted_block}, turn) AS block",
            f"least({block_words}, source_size - turn * {block_words},"
            f" quota - epoch * source_size - turn * {block_words}) AS length",
        )
    )


def mix_sources(
    docs: DataFrame,
    weight: str,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus word count, allocated to sources by ``weight``.

    ``weight`` is a SQL expression over ``source`` (name), ``source_size`` (word count) and
    ``rank`` (zero-based, by code point). A null or negative weight counts as 0. No source is read
    more than ``max_epochs`` times, and each meets its target to the nearest word.

    Rows with a null source form a separate source, which ranks last. Null and blank texts have
    no words and are never sampled. Duplicate rows count as separate documents, and a long text
    spans several blocks. An empty table gives an empty mix. Other columns are ignored.
    """
    results_dir = ScratchDir(docs.sparkSession).until_exit()
    with workspace(docs.sparkSession) as scratch:
        size = f"bigint(coalesce(regexp_count(text, {WORD_PATTERN}), 0))"
        columns = aliased_columns(
            source_key=_SOURCE_KEY, row_key=_ROW_KEY, size=size, row=ROW_ID_EXPR
        )
        doc_sizes = scratch.keep(docs.select("doc_id", "source", *columns))
        doc_sizes = doc_sizes.selectExpr("*", f"xxhash64({seed}, row_key) AS lot")
        # Duplicate rows are interchangeable. Row ids only let the sort range-partition them.
        order = ["source_key", "lot", "row_key", "row"]
        stream = with_running_total(
            doc_sizes, order, "size", "stream_end", scratch, one_task_bytes=0
        )

        sources = stream.groupBy("source_key", "source").agg(
            *aliased_columns(source_size="sum(size)", origin="min(stream_end - size)")
        )
        ranked = with_running_total(
            scratch.keep(sources), ["source_key"], "1", "nth", scratch
        )
        weighted = ranked.selectExpr("*", "nth - 1 AS rank").selectExpr(
            "source_key",
            "source_size",
            "origin",
            f"greatest(double({weight}), 0) AS weight",
        )
        sources = _allocate_word_budget(scratch.keep(weighted), budget, max_epochs)
        draws = results_dir.keep(
            _sample_blocks(sources, block_words, shard_blocks, seed, scratch)
        )
        layout = results_dir.keep(
            join_lookup(stream, sources, ["source_key"], "inner", "row")
        )

    block_range = (
        f"sequence(begin DIV {block_words}, (begin + size - 1) DIV {block_words})"
    )
    spans = (
        layout.filter("size > 0")
        .selectExpr("*", "stream_end - size - origin AS begin")
        .selectExpr("*", f"explode({block_range}) AS block")
        .join(draws.hint("merge"), ["source_key", "block"])
        .selectExpr("*", f"begin - block * {block_words} AS shift")
        .selectExpr(
            *("shard", "slot", "source", "epoch", "block", "doc_id"),
            "greatest(shift, 0) AS offset",
            "greatest(-shift, 0) AS first_word",
            "least(shift + size, length) - greatest(shift, 0) AS n_words",
            *("size", "row_key", "stream_end"),
        )
    )
    return MixPlan(docs, layout, spans.filter("n_words > 0"))
