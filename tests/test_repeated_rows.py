"""Tests that duplicate detection is exact, uses one shuffle and avoids sorting a hot key in a single task."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import expr

from assayer.operators import quality
from assayer.sources.scratch import literal_table
from tests.support import collect_sorted_rows


def test_plan_has_one_shuffle_and_no_join(spark, many_slices, capsys):
    df = spark.range(10_000).selectExpr("id", "id % 2 AS g", "id % 9998 / 4 AS x")
    duplicates_df = quality.find_duplicate_rows(df, "id", ["g"], ["x"])
    duplicates_df.explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange"), plan.count("Join")) == (1, 0)
    assert collect_sorted_rows(duplicates_df) == [(9998, 0, 0), (9999, 1, 1)]


def test_hot_key_is_isolated_with_few_false_positives(spark, many_slices):
    df = spark.range(10_000).selectExpr(
        "id", "IF(id % 5 = 0, NULL, id % 9995 / 4) AS x"
    )
    hot_candidates_df = df.filter(quality.maybe_hot(df, ["x"]))
    assert hot_candidates_df.filter("x IS NULL").count() == 2000
    assert hot_candidates_df.count() < 2500
    expected = [(row_id, 0) for row_id in range(5, 10_000, 5)] + [
        (9995 + row_id, row_id) for row_id in range(1, 5)
    ]
    assert (
        collect_sorted_rows(quality.find_duplicate_rows(df, "id", [], ["x"]))
        == expected
    )


@pytest.mark.parametrize("hot", ["false", "g = 1", "true"])
def test_edge_cases_match_for_hot_and_non_hot_keys(spark, monkeypatch, hot):
    monkeypatch.setattr(quality, "maybe_hot", lambda *_: expr(hot), raising=False)
    rows = [
        (1, 1, 0.0, "a"),
        (1, 1, 0.0, "a"),
        (2, 1, -0.0, "a"),
        (2, 1, -0.0, "a"),
        (None, 1, 0.0, "a"),
    ]
    rows += [
        (3, 1, 0.0, "A"),
        (4, 2, 0.0, "a"),
        (5, 2, None, None),
        (6, 2, math.nan, None),
        (7, 2, None, ""),
    ]
    rows += [
        (8, None, 1.0, "a"),
        (9, None, 1.0, "a"),
        (10, 2, math.inf, "a"),
        (11, 2, math.inf, "a"),
    ]
    df = literal_table(spark, rows, "id int, g int, x double, site string")
    assert collect_sorted_rows(
        quality.find_duplicate_rows(df, "id", ["g"], ["x", "site"])
    ) == [
        (2, 1, 1),
        (2, 1, 1),
        (6, 2, 5),
        (11, 2, 10),
    ]


def test_empty_table_has_no_duplicates(spark):
    duplicates_df = quality.find_duplicate_rows(
        literal_table(spark, [], "id int, g int, x double"), "id", ["g"], ["x"]
    )
    assert (duplicates_df.columns, duplicates_df.count()) == (
        ["id", "g", "first_id"],
        0,
    )
