"""Tests for the operators that replace whole-group window functions, checked against pure Python references."""

from __future__ import annotations

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    greatest,
    lit,
    make_dt_interval,
    rand,
    timestamp_diff,
)

from assayer.functions.temporal import timestamp_ntz_literal, span
from assayer.operators.ordering import (
    SLICE_COLUMN,
    top_n_per_group,
    range_partition,
    running_totals,
    with_sequential_ids,
    with_global_row_number,
)
from assayer.operators.skew import broadcast_if_small, skew_safe_join
from assayer.operators.succession import as_of_join, apply_rate_limit, successors
from assayer.sources.scratch import literal_table
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_slices")


@pytest.fixture
def lopsided():
    rng = random.Random(3)
    return [
        ("hot" if step % 3 else f"g{step % 30}", step, rng.randint(-5, 9))
        for step in rng.sample(range(3000), 900)
    ]


def _final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("Initial Plan")[0]


def test_range_partition_spreads_hot_key_across_partitions(spark, lopsided):
    partitioned_df = range_partition(
        literal_table(spark, lopsided, "g string, step int, amount int"),
        ["g"],
        ["step"],
    )
    assert (
        max(size for _, size in partitioned_df.groupBy(SLICE_COLUMN).count().collect())
        < len(lopsided) / 4
    )


def test_running_totals_carry_across_partitions(spark, lopsided):
    totals_df = running_totals(
        literal_table(spark, lopsided, "g string, step int, amount int"),
        ["g"],
        ["step"],
        s="amount",
    )
    expected = []
    for group in sorted({row[0] for row in lopsided}):
        group_rows = sorted(row for row in lopsided if row[0] == group)
        sums = list(accumulate(row[2] for row in group_rows))
        expected += [
            (*row, running_total, sums[-1])
            for row, running_total in zip(group_rows, sums, strict=True)
        ]
    assert (
        collect_sorted_rows(totals_df, "g", "step", "amount", "s_through", "s_total")
        == expected
    )


def test_global_row_numbers_follow_sort_order_without_gaps(spark, lopsided):
    df = literal_table(spark, lopsided, "g string, step int, amount int")
    numbered_df, row_count = with_global_row_number(df, [desc("amount"), "step"])
    sorted_rows = sorted(lopsided, key=lambda row: (-row[2], row[1]))
    assert row_count == len(lopsided)
    assert collect_sorted_rows(numbered_df, "position", "step") == [
        (position, row[1]) for position, row in enumerate(sorted_rows, 1)
    ]


def test_sequential_ids_start_after_max_existing_id(spark):
    new_df = literal_table(spark, [("b",), ("a",)], "name string")
    existing_df = spark.range(41)
    assert collect_sorted_rows(
        with_sequential_ids(new_df, ["name"], existing_df, "id")
    ) == [("a", 41), ("b", 42)]
    assert collect_sorted_rows(
        with_sequential_ids(new_df, ["name"], existing_df.limit(0), "id")
    ) == [("a", 1), ("b", 2)]


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark, capsys):
    top_n_df = top_n_per_group(
        spark.range(1000).withColumn("g", col("id") % 2), ["g"], [desc("id")], 2
    )
    assert collect_sorted_rows(top_n_df, "id") == [(996,), (997,), (998,), (999,)]
    assert "Partial" in _final_plan(top_n_df, capsys)


@pytest.mark.parametrize("stretch_rows", [60, 20_000])
def test_successors_match_sequential_scan(spark, stretch_rows):
    rng = random.Random(5)
    rows = [("rising", step, step + rng.randint(-6, 6)) for step in range(180)]
    rows += [(f"g{step % 3}", step, rng.randint(0, 99)) for step in range(300)]
    rows += [("barren", step, {0: 50, 555: 60}.get(step, 1)) for step in range(700)]
    expected, best_scores = [], {}
    for group, step, score in sorted(rows):
        if score >= best_scores.get(group, score):
            best_scores[group] = score
            expected.append((group, step, score))
    candidates_df = literal_table(spark, rows, "g string, step int, score int")
    accepted_df = successors(
        candidates_df,
        ["g"],
        ["step"],
        lambda candidate, current: candidate["score"] >= current["score"],
        stretch_rows,
    )
    assert collect_sorted_rows(accepted_df) == expected


def test_successors_scale_to_a_million_mostly_improving_versions(spark):
    df = spark.range(1_000_000).select(
        lit("m").alias("g"), "id", expr("IF(id % 10 = 9, 0, id) AS score")
    )
    accepted_df = successors(
        df,
        ["g"],
        ["id"],
        lambda candidate, current: candidate["score"] >= current["score"],
    )
    assert accepted_df.agg(
        count("*"), count_distinct("id"), expr("count_if(id % 10 = 9)")
    ).first() == (9e5, 9e5, 0)


def test_rate_limit_matches_sequential_scan_on_dense_events(spark):
    rng, expected = random.Random(2), []
    rows = [(rng.choice("aaab"), rng.randrange(3000)) for _ in range(4000)]
    for group, minute in sorted(rows):
        if not expected or expected[-1][0] != group or minute >= expected[-1][1] + 60:
            expected.append((group, minute))
    start = timestamp_ntz_literal("2025-01-01")
    events_df = literal_table(spark, rows, "g string, t int").withColumn(
        "t", start + make_dt_interval(mins="t")
    )
    rate_limited_df = apply_rate_limit(events_df, ["g"], "t", span(hours=1))
    assert (
        collect_sorted_rows(
            rate_limited_df.withColumn("t", timestamp_diff("MINUTE", start, "t"))
        )
        == expected
    )


def test_as_of_join_includes_equal_timestamps_and_excludes_later_ones(spark):
    right_rows = [
        ("a", 5, 50),
        ("a", 5, 51),
        ("a", 9, 90),
        ("a", None, 99),
        ("b", 1, 10),
    ]
    left_rows = [(1, "a", 4), (2, "a", 5), (3, "a", 8), (4, "a", 100), (5, "c", 100)]
    joined_df = as_of_join(
        literal_table(spark, left_rows, "id int, g string, at int"),
        literal_table(spark, right_rows, "g string, at int, fact int"),
        "id",
        ["g"],
        "fact",
    )
    assert collect_sorted_rows(joined_df) == [
        (1, None),
        (2, 51),
        (3, 51),
        (4, 90),
        (5, None),
    ]


def test_skew_safe_join_lets_aqe_split_hot_key_joined_to_its_own_aggregate(
    spark, capsys, configure
):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    join_key = greatest(col("id") % 300, lit(200)).alias("key")
    df = spark.range(60_000, numPartitions=8).select(join_key, rand(1))
    assert "skew=true" in _final_plan(
        skew_safe_join(df, df.groupBy("key").count(), "key"), capsys
    )


def test_only_small_tables_are_broadcast(spark, capsys):
    df, lookup_df = spark.range(1000), spark.range(50)
    assert "Broadcast" in _final_plan(
        df.join(broadcast_if_small(lookup_df, limit=50), "id"), capsys
    )
    assert "Broadcast" not in _final_plan(
        df.join(broadcast_if_small(lookup_df, limit=49), "id"), capsys
    )
