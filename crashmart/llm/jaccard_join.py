"""An exact Jaccard self-join on word shingles using vertical partitioning (Rong et al., 2017).

The global shingle order is partitioned into fragments (see ``shingle_order``). A pair's overlap
is counted per fragment and then summed. Prefix and positional filtering prune the candidates: two
sets can only reach the threshold if they share one of their rarest shingles early enough in both.
Results are never sampled or truncated.

Connected components do not need links between nodes that are already connected. Each text is
first compared with one likely match, which connects a near-duplicate cluster with one link per
text. The exact search then only compares across components. It widens a text's candidate set
until all candidates are checked or in the same component, avoiding a quadratic number of pairs
per cluster. Links within a cluster are counted in tiles (see ``link_counts``). Only listing the
links requires one row per link.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from crashmart.functions.expressions import aliased_columns
from crashmart.llm.frames import (
    materialize,
    deduplicate_by_key,
    select_rows_by_key,
    row_key,
    workspace,
)
from crashmart.llm.link_counts import TILE_SHINGLES, TILE_TEXTS, count_links
from crashmart.llm.shingle_order import UNSHARED, vertical_segments
from crashmart.operators.components import component_members, connected_components
from crashmart.operators.joins import salted_join, with_group_totals
from crashmart.runtime.scratch import ScratchDir

_ROW_KEY = row_key("text")
# Per-row overhead in a block, in bytes, excluding the text.
_ROW_BYTES = 64
# Approximate initial candidate limit per shingle, and its growth factor per pass.
_FIRST_REACH, _WIDENING = 256, 16
_COMPONENT_COLUMNS = (
    "doc_id",
    "n_shingles",
    "if(n_shingles = 0, doc_id, keeper.doc_id) AS component_id",
    "if(n_shingles = 0, 1, members) AS component_size",
)


@dataclass(frozen=True)
class _Corpus:
    """Materialized tables of all ``rows``, one ``node`` per distinct text, and their segments."""

    rows: DataFrame
    nodes: DataFrame
    segments: DataFrame
    percent: int
    scratch: ScratchDir

    @classmethod
    def of(
        cls, docs: DataFrame, width: int, percent: int, scratch: ScratchDir
    ) -> _Corpus:
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity must be 1 to 100 percent"
            )
        texts = docs.selectExpr(
            "doc_id", f"{_ROW_KEY} AS row_key", "coalesce(text, '') AS text"
        )
        metadata_columns = aliased_columns(
            digest="unhex(sha2(text, 256))", bytes="octet_length(text)"
        )
        rows = scratch.keep(texts.select("doc_id", "row_key", *metadata_columns))
        canonical_expr = "min(struct(doc_id IS NULL AS unnamed, doc_id, row_key))"
        distinct_texts = rows.groupBy("digest").agg(
            *aliased_columns(first=canonical_expr, copies="count(*)")
        )
        nodes = scratch.keep(
            distinct_texts.selectExpr("*", "monotonically_increasing_id() AS node")
        )

        total_bytes = rows.selectExpr(
            f"coalesce(sum(bytes + {_ROW_BYTES}L), 0)"
        ).first()[0]
        texts = deduplicate_by_key(texts, rows)
        node_keys = nodes.select("first.row_key", "node")
        segments = scratch.keep(
            vertical_segments(texts, node_keys, total_bytes, width, percent)
        )
        return cls(rows, nodes, segments, percent, scratch)

    def _suffices(self, overlap: str, size: str, other_size: str) -> str:
        return f"{100 + self.percent} * {overlap} >= {self.percent} * ({size} + {other_size})"

    def sizes(self) -> DataFrame:
        """Return the nodes with their shingle count, ``n_shingles``."""
        sizes = self.segments.filter(f"fragment = {UNSHARED}")
        return self.nodes.join(sizes.selectExpr("node", "size AS n_shingles"), "node")

    def postings(self, *extra_columns: str) -> DataFrame:
        """Return each set's prefix shingles, where enough of the set remains to meet the threshold."""
        prefix_filter = f"100 * remaining >= {self.percent} * size"
        return (
            self.segments.filter(prefix_filter)
            .selectExpr("*", "posexplode(shingles) AS (nth, shingle)")
            .selectExpr(
                "shingle",
                "node",
                "size",
                "remaining - nth AS remaining",
                *extra_columns,
            )
            .filter(prefix_filter)
        )

    def likely_pairs(self) -> DataFrame:
        """Pair each ``node`` with at most one ``other``: the most frequent leader of its shingles.

        A shingle's ``leader`` is the text with the smallest fraction of its set before that
        shingle. Among near duplicates, this is the text closest to their shared content.
        """
        leader_expr = "max(struct(remaining / size AS share, node, size, remaining))"
        with_leaders = with_group_totals(
            self.postings(), ["shingle"], "node", leader=leader_expr
        )
        positional_filter = self._suffices(
            "least(remaining, leader.remaining)", "size", "leader.size"
        )
        votes = with_leaders.filter(
            f"node != leader.node AND {positional_filter}"
        ).groupBy("node", *aliased_columns(other="leader.node"))
        return (
            votes.count()
            .groupBy("node")
            .agg(*aliased_columns(other="max(struct(count, other)).other"))
        )

    def contested(self, postings: DataFrame) -> DataFrame:
        """Return the postings of shingles that occur in more than one component (``party``).

        ``holders`` is the shingle's posting count. ``seeks`` marks the probe side of the join:
        postings that can still meet the threshold and are not in the shingle's highest ``party``.
        """
        with_stats = with_group_totals(
            postings,
            ["shingle"],
            "node",
            lowest="min(party)",
            highest="max(party)",
            holders="count(*)",
            smallest="min(size)",
        )
        is_probe_expr = f"party != highest AND {self._suffices('remaining', 'size', 'smallest')} AS seeks"
        shared_postings = with_stats.filter("lowest != highest")
        return self.scratch.keep(
            shared_postings.selectExpr(*postings.columns, "holders", is_probe_expr)
        )

    def possible_pairs(
        self, shared_postings: DataFrame, candidate_filter: str = "true"
    ) -> DataFrame:
        """Pair each probe with potential matches in a higher ``party`` that pass ``candidate_filter``."""
        probes = shared_postings.filter("seeks").selectExpr(
            "shingle", "struct(node, party, size, remaining) AS seeker"
        )
        positional_filter = self._suffices(
            "least(remaining, seeker.remaining)", "size", "seeker.size"
        )
        joined = salted_join(
            shared_postings.filter(candidate_filter), probes, ["shingle"], "node"
        )
        pairs = joined.filter(f"seeker.party < party AND {positional_filter}")
        return pairs.selectExpr(
            "node", "seeker.node AS other", "array(party, seeker.party) AS parties"
        ).distinct()

    def links(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold, with ``high`` and ``low`` nodes and ``jaccard``."""
        pairs = self.scratch.keep(pairs)
        segments = self.segments.filter(f"fragment != {UNSHARED}").drop("remaining")
        other_segments = segments.toDF(
            "other", "other_size", "fragment", "other_shingles"
        )
        per_fragment = self.scratch.keep(
            salted_join(pairs, other_segments, ["other"], "node")
        )
        partial_overlaps = salted_join(
            per_fragment, segments, ["node", "fragment"], "other"
        ).selectExpr("*", "size(array_intersect(shingles, other_shingles)) AS overlap")
        total_overlaps = partial_overlaps.groupBy(
            *pairs.columns, "size", "other_size"
        ).agg(*aliased_columns(overlap="sum(overlap)"))
        verified_pairs = total_overlaps.filter(
            self._suffices("overlap", "size", "other_size")
        )
        return self.scratch.keep(
            verified_pairs.selectExpr(
                *pairs.columns,
                "greatest(node, other) AS high",
                "least(node, other) AS low",
                "overlap / (size + other_size - overlap) AS jaccard",
            )
        )

    def all_links(self) -> DataFrame:
        """Return every link between distinct texts exactly once."""
        shared_postings = self.contested(
            self.postings().selectExpr("*", "node AS party")
        )
        return self.links(self.possible_pairs(shared_postings).drop("parties"))

    def linked_rows(self, components: DataFrame) -> DataFrame:
        """Add ``partners`` to each node: the number of exact and near duplicates of each of its rows.

        Links never cross components, and the texts of a two-text component are known to be linked.
        """
        num_tiles = (
            f"ceil(greatest(texts / {TILE_TEXTS}, all_shingles / {TILE_SHINGLES}))"
        )
        tile_assignments = components.filter("texts > 2").select(
            "node",
            "component",
            "copies",
            *aliased_columns(tiles=num_tiles, tile=f"pmod(hash(node), {num_tiles})"),
        )
        shared_segments = self.segments.filter(f"fragment != {UNSHARED}")
        tiled = self.scratch.keep(
            shared_segments.join(tile_assignments.hint("merge"), "node")
        )
        prefix_postings = replace(self, segments=tiled.filter("tiles > 1")).postings(
            "component", "tile"
        )
        with_counts = components.join(
            count_links(tiled, prefix_postings, self.percent), "node", "left"
        )
        return with_counts.selectExpr(
            "*", "if(texts > 2, copies + linked, members) - 1 AS partners"
        )

    def roots(self) -> DataFrame:
        """Return the connected components of the similarity graph as ``node`` and ``root``."""
        roots = connected_components(self.links(self.likely_pairs()), self.scratch)
        postings = self.postings()
        candidate_limit = _FIRST_REACH
        # Order the current components by size so small ones probe large ones, never the reverse.
        component_key = aliased_columns(
            party="struct(coalesce(group_size, 1) AS size, coalesce(root, node) AS root)"
        )
        while True:
            members = postings.join(
                self.scratch.keep(component_members(roots)), "node", "left"
            )
            shared_postings = self.contested(
                members.select(*postings.columns, *component_key)
            )
            max_postings = shared_postings.selectExpr(
                "max(if(seeks, holders, 0))"
            ).first()[0]
            if not max_postings:
                return roots
            candidate_filter = (
                f"(xxhash64(node) >>> 1) / {2**63}D * holders <= {candidate_limit}"
            )
            new_links = self.links(
                self.possible_pairs(shared_postings, candidate_filter)
            )
            merges = new_links.selectExpr(
                "array_max(parties.root)", "array_min(parties.root)"
            )
            roots = connected_components(
                merges.union(roots).toDF("high", "low"), self.scratch
            )
            if max_postings <= candidate_limit:
                return roots
            postings = shared_postings.filter(f"holders > {candidate_limit}").select(
                postings.columns
            )
            candidate_limit *= _WIDENING

    def groups(self, with_partners: bool = False) -> DataFrame:
        """Return each row with ``n_shingles`` and its component's ``keeper`` and ``members`` count.

        ``keeper`` is the canonical row. Set ``with_partners`` to add the link count, ``partners``.
        """
        with_roots = self.sizes().join(self.roots(), "node", "left")
        with_roots = self.scratch.keep(
            with_roots.selectExpr("*", "coalesce(root, node) AS component")
        )
        components = with_group_totals(
            with_roots,
            ["component"],
            "node",
            keeper="min(first)",
            members="sum(copies)",
            texts="count(*)",
            all_shingles="sum(n_shingles)",
        )
        columns = ["digest", "n_shingles", "keeper", "members"]
        if with_partners:
            components = self.linked_rows(self.scratch.keep(components))
            columns.append("partners")
        return salted_join(self.rows, components.select(columns), ["digest"], "row_key")


def near_duplicate_components(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` per input row.

    Each document is represented by the set of ``width``-word shingles in its full text, with A-Z
    lowercased; a shorter text forms a single shingle. Documents are linked if their Jaccard
    similarity is at least ``percent``. ``component_id`` is the connected component's smallest ID.

    Null or blank texts have no shingles and no links. Duplicate rows and IDs are counted
    individually, and ``component_id`` is null only if all IDs in the component are null. Other
    columns are dropped. Empty input yields empty output.
    """
    with workspace(docs.sparkSession) as scratch:
        components = _Corpus.of(docs, width, percent, scratch).groups()
        return materialize(components.selectExpr(*_COMPONENT_COLUMNS))


def near_duplicate_links(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Return the output of ``near_duplicate_components`` plus each row's link count, ``n_links``.

    Exact duplicates are counted without generating pairs. Distinct texts in a cluster are compared
    pairwise in bounded-size matrices, so prefer ``near_duplicate_components`` if it is sufficient.
    """
    with workspace(docs.sparkSession) as scratch:
        components = _Corpus.of(docs, width, percent, scratch).groups(
            with_partners=True
        )
        n_links = "if(n_shingles = 0, 0, partners) AS n_links"
        return materialize(components.selectExpr(*_COMPONENT_COLUMNS, n_links))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the row with the smallest ID in each component, leaving its columns unchanged.

    Documents with no words are only deduplicated by ID and text.
    """
    with workspace(docs.sparkSession) as scratch:
        corpus = _Corpus.of(docs, width, percent, scratch)
        retained = corpus.groups().filter("n_shingles = 0 OR row_key = keeper.row_key")
        selection = materialize(
            retained.selectExpr("row_key", "1 AS copies").distinct()
        )
        return select_rows_by_key(docs, _ROW_KEY, corpus.rows, selection)


class SimilarPairs(NamedTuple):
    """The result of a similarity self-join.

    ``members`` maps each ``doc_id`` to a ``text_id``, the smallest ID with identical text.
    ``pairs`` lists every link between distinct texts: ``text_id``, ``other_id`` and ``jaccard``.
    """

    members: DataFrame
    pairs: DataFrame


def similar_pairs(docs: DataFrame, width: int = 5, percent: int = 75) -> SimilarPairs:
    """Return all links defined by ``near_duplicate_components``, without expanding exact duplicates.

    The number of links is quadratic in the number of distinct texts in a near-duplicate cluster.
    Prefer ``near_duplicate_components`` if only the components are needed.
    """
    with workspace(docs.sparkSession) as scratch:
        corpus = _Corpus.of(docs, width, percent, scratch)
        text_ids = corpus.nodes.selectExpr("digest", "node", "first.doc_id AS text_id")
        pairs = corpus.all_links()
        for endpoint, other_endpoint in (("high", "low"), ("low", "high")):
            endpoint_ids = text_ids.selectExpr(
                f"node AS {endpoint}", f"text_id AS {endpoint}_id"
            )
            pairs = scratch.keep(
                salted_join(pairs, endpoint_ids, [endpoint], other_endpoint)
            )
        ordered_pairs = pairs.selectExpr(
            "array_sort(array(low_id, high_id)) AS ids", "jaccard"
        )
        members = salted_join(corpus.rows, text_ids, ["digest"], "row_key")
        return SimilarPairs(
            materialize(members.select("doc_id", "text_id")),
            materialize(
                ordered_pairs.selectExpr(
                    "ids[0] AS text_id", "ids[1] AS other_id", "jaccard"
                )
            ),
        )
