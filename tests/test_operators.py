"""Compare generic operators with brute-force results on their small- and large-input code paths."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, product

import pytest

from crashmart.operators import near_duplicates
from crashmart.operators.components import (
    _large_star,
    _small_star,
    connected_components,
)
from crashmart.operators.joins import join_lookup, salted_join, with_group_totals
from crashmart.operators.lookups import lookup_key, get_latest_per_key
from crashmart.operators.near_duplicates import near_duplicate_groups
from crashmart.operators.numbering import LoadOrder, with_running_total
from crashmart.operators.patterns import cube_totals
from crashmart.operators.repeats import flag_duplicate_candidates
from crashmart.operators.sampling import stratified_sample
from crashmart.operators.unions import union_all, cast_int_columns
from crashmart.plans.duplicates import COMPARISON_COLUMNS, BLOCKING_COLUMNS
from crashmart.queries import quality, sql_parts
from crashmart.sources.inline import inline_table
from tests.support.compare import sort_nulls_last, rows, sorted_rows, sql_rows


def reference_connected_components(edges):
    """Map each node in the edge list to the smallest node in its connected component."""
    neighbours, roots = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start in sorted(neighbours):
        frontier = [start]
        while frontier:
            node = frontier.pop()
            if node not in roots:
                roots[node] = start
                frontier.extend(neighbours[node])
    return roots


def brute_force_duplicate_groups(records, equal):
    """Group near-duplicates by comparing all pairs of records within each block.

    Each record is (id, *blocking values, *comparison values), and ``equal`` is the number of
    blocking columns.
    """
    blocks = defaultdict(list)
    for record in records:
        blocks[record[1 : 1 + equal]].append(record)
    roots = reference_connected_components(
        (a[0], b[0])
        for block in blocks.values()
        for a, b in combinations(block, 2)
        if sum(x != y for x, y in zip(a[1:], b[1:])) <= 1
    )
    sizes = Counter(roots.values())
    return sorted((node, root, sizes[root]) for node, root in roots.items())


@pytest.mark.parametrize("one_task_bytes", [0, 2**30], ids=["in ranges", "in one task"])
def test_running_total_in_nulls_last_order(spark, scratch, configure, one_task_bytes):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keys = sort_nulls_last(product(["", "a", "B", "ñ", None], [*range(-20, 20), None]))
    weighted = [(*key, index % 4) for index, key in enumerate(keys)]
    shuffled = random.Random(1).sample(weighted, len(weighted))
    df = inline_table(spark, shuffled, "a STRING, b INT, w INT").repartition(5)

    result_df = with_running_total(
        df, ["a", "b"], "w", "total", scratch, one_task_bytes
    )
    totals = accumulate(row[2] for row in weighted)
    assert sorted_rows(result_df) == [
        (*row, total) for row, total in zip(weighted, totals)
    ]


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_load_order_is_dense_across_gaps_and_files(
    spark, scratch, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    positions = [-(2**63), *range(-9_000, 30_000, 7), 2**40, 2**63 - 1]
    ordered = list(product(["Z", "a", "á"], positions))
    df = inline_table(spark, ordered[::-1], "file STRING, position BIGINT").repartition(
        7
    )
    order = LoadOrder.of(df, ["file", "position"], scratch)
    expected = [(*row, row_number) for row_number, row in enumerate(ordered, start=11)]
    assert sorted_rows(order.number(order.locate(df), "id", after=10)) == expected

    subset = set(
        rows(order.number(order.covering(2, 6_000).locate(df), "id", after=10))
    )
    assert set(expected[1:6_000]) <= subset < set(expected[1:8_000])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, configure, how):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(300).selectExpr("nullif(greatest(id - 200, 0), 7) AS key", "id")
    lookup_df = spark.range(0, 200, 2).selectExpr("id AS key", "-id AS value")
    result_df = join_lookup(df, lookup_df, ["key"], how, spread_by="id")
    assert sorted_rows(result_df) == sorted_rows(df.join(lookup_df, "key", how))


def test_hot_key_is_distributed_across_partitions_without_aqe(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    df = spark.range(8_000).selectExpr("id", "id DIV 10000 AS key")
    joined_df = join_lookup(
        df, spark.range(5).toDF("key"), ["key"], "inner", spread_by="id"
    )
    partition_sizes = Counter(rows(joined_df.selectExpr("spark_partition_id()")))
    assert max(partition_sizes.values()) < 8_000 / 3


def test_lookup_is_null_safe_and_preserves_row_count(spark):
    dim_df = inline_table(
        spark, [(1, None, 0), (2, 0, None), (3, 0, 0)], "key INT, a INT, b INT"
    )
    pairs = [(None, 0), (0, None), (0, 0), (0, 0), (None, None)]
    df = inline_table(spark, pairs, "a INT, y INT")
    result_df = lookup_key(
        df, dim_df, "key", {"a": "a", "b": "y"}, ["a", "b"], spread_by="a"
    )
    assert sorted_rows(result_df) == [
        (0, 0, 3),
        (0, 0, 3),
        (0, None, 2),
        (None, 0, 1),
        (None,) * 3,
    ]


def test_latest_version_is_kept_even_with_null_values(spark):
    versions = [(1, 1, 7), (1, 3, None), (1, 3, None), (2, 1, 5)]
    df = inline_table(spark, versions, "key INT, version INT, value INT")
    assert sorted_rows(get_latest_per_key(df, ["key"], "version")) == [
        (1, 3, None),
        (2, 1, 5),
    ]


def test_union_aligns_mismatched_schemas(spark):
    dfs = [
        inline_table(spark, [(1, 2), (1, 2)], "a INT, b INT"),
        inline_table(spark, [("x", 23.9)], "B STRING, A DOUBLE"),
        inline_table(spark, [(2**40,)], "a BIGINT"),
    ]
    union_df = union_all(cast_int_columns(df, ["a", "b"]) for df in dfs)
    assert sorted_rows(union_df) == [(1, 2), (1, 2), (23, None), (None, None)]


def test_connected_components_on_path_star_and_random_graphs(spark, scratch):
    rng = random.Random(2)
    path = rng.sample(range(-100, 100), 200)
    edges = list(zip(path, path[1:])) + [(5_000, leaf) for leaf in range(4_900, 5_100)]
    edges += [tuple(rng.sample(range(1_000, 1_400), 2)) for _ in range(250)]
    edges_df = inline_table(
        spark, [(max(e), min(e)) for e in edges * 2], "high BIGINT, low BIGINT"
    )
    expected = sorted(
        (node, root)
        for node, root in reference_connected_components(edges).items()
        if node != root
    )
    assert sorted_rows(connected_components(edges_df, scratch)) == expected


@pytest.mark.parametrize(("step", "hub"), [(_large_star, "low"), (_small_star, "high")])
def test_high_degree_node_edges_are_distributed_across_partitions(
    spark, configure, step, hub
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    endpoints = {"high": "2 * id + 1", "low": "2 * id"}
    endpoints[hub] = (
        f"if(id % 10 = 0, {endpoints[hub]}, {-1 if hub == 'low' else 10**6})"
    )
    edges_df = spark.range(20_000).selectExpr(
        *(f"{expr} AS {name}" for name, expr in endpoints.items())
    )
    partition_sizes = Counter(rows(step(edges_df).selectExpr("spark_partition_id()")))
    assert (
        partition_sizes.total() == 20_000 and max(partition_sizes.values()) < 20_000 / 4
    )


def test_group_totals_and_salted_join_match_unsalted_equivalents(spark):
    df = spark.range(3_000).selectExpr("id", "if(id % 3 = 0, 0, id DIV 2) AS key")
    totals_df = with_group_totals(df, ["key"], "id", total="sum(id)")
    expected = sorted_rows(
        df.selectExpr("key", "id", "sum(id) OVER (PARTITION BY key)")
    )
    assert sorted_rows(totals_df) == expected
    lookup_df = spark.range(1_000).selectExpr("id DIV 2 AS key", "id AS entry")
    joined_df = salted_join(df, lookup_df, ["key"], "id")
    assert sorted_rows(joined_df) == sorted_rows(df.join(lookup_df, "key"))


@pytest.mark.parametrize(("bitmap_words", "passed"), [(1, 2_000), (1 << 20, 1_000)])
def test_all_duplicate_keys_are_flagged(spark, scratch, bitmap_words, passed):
    df = spark.range(2_000).selectExpr("if(id < 1000, id DIV 2, id) AS key")
    flagged = rows(
        flag_duplicate_candidates(df, "key", scratch, bitmap_words=bitmap_words).filter(
            "repeats"
        )
    )
    assert sum(key < 500 for key, _ in flagged) == 1_000 and len(flagged) <= passed


def test_near_duplicates_match_brute_force(spark, scratch):
    rng = random.Random(3)
    values = [None, 0, 1, 2, 3, 4, 5, -(2**31)]
    days = [None, *range(15)]
    attributes = [(rng.choice(days), *rng.choices(values, k=4)) for _ in range(700)]
    attributes += [(7, *rng.choices(values, k=4)) for _ in range(150)] + [
        (7, 0, 0, 0, 0)
    ] * 300
    records = [
        (key, *row)
        for key, row in zip(rng.sample(range(-999, 10**12), 1_150), attributes)
    ]
    df = inline_table(spark, records, "id BIGINT, day INT, a INT, b INT, c INT, d INT")

    result_df = near_duplicate_groups(df, "id", ["day"], list("abcd"), scratch)
    assert sorted_rows(result_df) == brute_force_duplicate_groups(records, equal=1)


@pytest.mark.parametrize(("crowded_rows", "joined_days"), [(1_000, set()), (300, {7})])
def test_only_oversized_buckets_shuffle_edges(
    spark, scratch, monkeypatch, crowded_rows, joined_days
):
    rng, shuffled_days = random.Random(5), set()
    days = [*range(20)] * 15 + [7] * 400
    attributes = [(day, *rng.choices([None, *range(5)], k=4)) for day in days]
    records = [(key, *row) for key, row in enumerate(attributes)]
    df = inline_table(spark, records, "id BIGINT, day INT, a INT, b INT, c INT, d INT")

    def connected_components_spy(edges_df, scratch_dir):
        shuffled_days.update(days[key] for (key,) in rows(edges_df, "high"))
        return connected_components(edges_df, scratch_dir)

    monkeypatch.setattr(
        near_duplicates, "connected_components", connected_components_spy
    )
    monkeypatch.setattr(near_duplicates, "BUCKET_ROWS", 2)
    monkeypatch.setattr(near_duplicates, "CROWDED_ROWS", crowded_rows)
    result_df = near_duplicate_groups(df, "id", ["day"], list("abcd"), scratch)
    assert sorted_rows(result_df) == brute_force_duplicate_groups(records, equal=1)
    assert shuffled_days == joined_days


def test_duplicate_ids_merge_groups_but_null_ids_do_not(spark, scratch, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET_ROWS", 1)
    records = [(key, day, 0, 0) for day in range(3) for key in (day, 9)]
    records += [(5, 5, 0, 0), (5, 5, 0, 0), (None, 5, 0, 1), (6, 5, 1, 1)]
    df = inline_table(spark, records, "id BIGINT, day INT, a INT, b INT")
    result_df = near_duplicate_groups(df, "id", ["day"], ["a", "b"], scratch)
    assert sorted_rows(result_df) == [(key, 0, 4) for key in (0, 1, 2, 9)]


def test_near_duplicate_reports_match_brute_force(spark, data_dir):
    columns = ", ".join(("record_id", *BLOCKING_COLUMNS, *COMPARISON_COLUMNS))
    valid_records = sql_rows(
        data_dir,
        f"SELECT {columns} FROM accident_records WHERE {sql_parts.VALID_RECORD_FILTER}",
    )
    expected = brute_force_duplicate_groups(valid_records, equal=len(BLOCKING_COLUMNS))
    assert sorted_rows(quality.double_report_groups(spark, data_dir)) == expected


def test_cube_totals_match_brute_force(spark):
    cells = [
        (*values, n)
        for n, values in enumerate(product([1, 2, None], repeat=4), start=1)
    ]
    expected = Counter()
    for *values, count in cells:
        expected.update(
            dict.fromkeys(product(*({value, None} for value in values)), count)
        )
    df = inline_table(spark, cells, "a INT, b INT, c INT, d INT, n BIGINT")
    result_df = cube_totals(df, list("abcd"), ["n"])
    assert sorted_rows(result_df) == sort_nulls_last(
        (*pattern, n) for pattern, n in expected.items()
    )


@pytest.mark.parametrize("one_in", [1, 3, 100])
def test_sample_selects_lowest_hashes_per_stratum(spark, scratch, one_in):
    sizes = [1, 2, 99, 100, 101, 20_000]
    population = [(size, size * 10**6 + n) for size in sizes for n in range(size)]
    df = inline_table(spark, population, "stratum INT, id BIGINT")
    sorted_by_hash = rows(
        df.selectExpr("*", "xxhash64(id, 0) >>> 1 AS t").orderBy("t").drop("t")
    )

    expected = []
    for size in sizes:
        quota = math.ceil(size / one_in)
        expected += [(*row, size / quota) for row in sorted_by_hash if row[0] == size][
            :quota
        ]
    sample_df = stratified_sample(
        df.repartition(3), ["stratum"], "id", one_in, "weight", scratch
    )
    assert sorted_rows(sample_df) == sorted(expected)
