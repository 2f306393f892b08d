from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from assayer.functions import tails
from assayer.functions.numeric import four_decimals, parse_number, whole_number
from assayer.sources.scratch import literal_table


def evaluate(spark, column_fn, schema, rows):
    input_df = literal_table(spark, rows, schema)
    return [
        row[0]
        for row in input_df.select(column_fn(*map(col, input_df.columns))).collect()
    ]


def test_parse_number_accepts_only_finite_decimals(spark):
    cases = {"7": 7.0, "-.5": -0.5, "+6.": 6.0, "1E-2": 0.01} | dict.fromkeys(
        [
            "",
            " 1",
            "1\n",
            "1d",
            "0x10",
            "NaN",
            "Infinity",
            "1e999",
            ".",
            "1e",
            "٣",
            None,
        ]
    )
    assert evaluate(spark, parse_number, "text string", zip(cases)) == list(
        cases.values()
    )


def test_whole_number_returns_null_for_fractional_or_out_of_range_values(spark):
    assert evaluate(
        spark, whole_number, "x double", zip([5.0, -0.0, 5.5, 3e10, None])
    ) == [5, 0, None, None, None]


def test_four_decimals_matches_python_formatting(spark):
    values = [
        *(np.arange(-20_000, 20_000, 5) / 1e5).tolist(),
        0.03125,
        0.09375,
        -0.0,
        -1e-9,
        320.0,
        1234567.00005,
        1e15,
    ]
    assert evaluate(spark, four_decimals, "x double", zip(values)) == [
        f"{value:.4f}" for value in values
    ]


def test_normal_tail(spark):
    z_scores = np.linspace(-8, 8, 65).tolist()
    expected = [math.erfc(z / math.sqrt(2)) / 2 for z in z_scores]
    assert evaluate(
        spark, tails.normal_tail, "z double", zip(z_scores)
    ) == pytest.approx(expected, abs=1e-7)


def test_chi_square_tail_for_small_and_large_degrees_of_freedom(spark):
    def compute_gamma_series_tail(statistic: float, dof: int) -> float:
        a, x = dof / 2, statistic / 2
        return 1 - math.fsum(
            math.exp((a + k) * math.log(x) - x - math.lgamma(a + k + 1))
            for k in range(20_000)
        )

    cases = [
        (max(0.01, dof + z_score * math.sqrt(2 * dof)), dof)
        for dof in (1, 2, 3, 14, 301, 4000, 49_999, 50_000, 1_000_000)
        for z_score in (-3, -0.7, 0, 0.7, 2, 6)
    ]
    actual = evaluate(
        spark,
        tails.chi_square_tail,
        "x double, k bigint",
        [*cases, (0.0, 3), (0.0, 0), (1e9, 5)],
    )
    assert actual == pytest.approx(
        [*[compute_gamma_series_tail(*case) for case in cases], 1, 1, 0], abs=5e-7
    )


def test_kolmogorov_tail_at_critical_values(spark):
    sample_size = 2 * 10**12
    cases = [
        (x / 1e6, sample_size, sample_size) for x in (0.0, 1.2238, 1.3581, 1.6276, 50.0)
    ]
    actual = evaluate(
        spark, tails.kolmogorov_tail, "d double, n bigint, m bigint", cases
    )
    assert actual == pytest.approx([1, 0.1, 0.05, 0.01, 0], abs=5e-5)
