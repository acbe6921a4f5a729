import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from jornada.functions.distributions import f_upper_tail, studentised_range_upper_tail
from jornada.operators.variance import one_way_anova, tukey_comparisons
from jornada.plans.informality.analysis import informality_anova, informality_tukey
from jornada.plans.microdata.income import income_anova
from jornada.plans.series import comparison
from tests import published
from tests.support import rate_lines, collect_sorted_tuples, write_inputs


def compute_tail_probabilities(spark, tail_fn, cases):
    df = spark.createDataFrame(list(cases), "statistic double, a bigint, b bigint")
    return [row[0] for row in df.select(tail_fn(*map(col, df.columns))).collect()]


@pytest.fixture
def published_dir(tmp_path):
    yearly_rates = enumerate(published.YEARLY_UNEMPLOYMENT, start=2015)
    return write_inputs(
        tmp_path,
        monthly_rates=rate_lines({1: published.UNEMPLOYMENT}, **published.FIRST_MONTH),
        external_rates=[
            {"territorio_id": 1, "anio": year, "tasa": rate}
            for year, rate in yearly_rates
        ],
    )


def test_anova_table_matches_reference_values(spark, published_dir):
    assert collect_sorted_tuples(
        comparison.source_comparison_anova(spark, published_dir),
        "fuente",
        "sc",
        "gl",
        "f",
        "p",
    ) == [
        ("dentro", pytest.approx(86.8573, abs=5e-5), 41, None, None),
        (
            "entre",
            pytest.approx(18.8725, abs=5e-5),
            2,
            pytest.approx(4.4543, abs=5e-5),
            0.0178,
        ),
        ("total", pytest.approx(105.7298, abs=5e-5), 43, None, None),
    ]


def test_tukey_comparisons_match_reference_values(spark, published_dir):
    rows = sorted(comparison.source_comparison_tukey(spark, published_dir).collect())
    assert [round(row.p_ajustada, 4) for row in rows] == [0.2298, 0.0133, 0.2244]
    assert [row.significativo for row in rows] == [False, True, False]


def test_f_upper_tail_matches_closed_form_for_three_groups(spark):
    cases = [
        (f, 2, dof)
        for f in (0.0, 0.3, 4.0, 50.0, 1e18)
        for dof in (1, 41, 10**6, 10**11)
    ]
    expected = [math.exp(-dof / 2 * math.log1p(2 * f / dof)) for f, _, dof in cases]
    assert compute_tail_probabilities(spark, f_upper_tail, cases) == pytest.approx(
        expected, abs=5e-7
    )


def test_studentised_range_tail_at_tabulated_critical_values(spark):
    cases = {
        (17.969, 2, 1): 0.05,
        (59.558, 20, 1): 0.05,
        (3.877, 3, 10): 0.05,
        (4.474, 10, 10**9): 0.05,
    }
    cases |= {
        (5.008, 10, 20): 0.05,
        (6.976, 3, 5): 0.01,
        (6.085, 100, 10**9): 0.05,
        (0.0, 5, 3): 1,
        (1e6, 5, 3): 0,
    }
    assert compute_tail_probabilities(
        spark, studentised_range_upper_tail, cases
    ) == pytest.approx(list(cases.values()), abs=1e-4)


@pytest.mark.parametrize("job", [income_anova, informality_anova])
def test_anova_p_values_match_simulation(spark, odd_dir, job):
    rng = np.random.default_rng(4)
    rows = job(spark, odd_dir).collect()
    assert any(row.p is not None for row in rows)
    for row in rows:
        simulated_p = row.f and np.mean(
            rng.f(row.k - 1, row.n - row.k, 400_000) > row.f
        )
        assert row.p == pytest.approx(simulated_p, abs=0.004)


def test_tukey_p_values_match_simulation(spark, data_dir):
    rng = np.random.default_rng(5)
    simulated_ranges = {}
    for row in informality_anova(spark, data_dir).filter("f is not null").collect():
        scale = np.sqrt(rng.chisquare(row.n - row.k, 300_000) / (row.n - row.k))
        simulated_ranges[row.territorio_id] = (
            np.ptp(rng.normal(size=(300_000, row.k)), axis=1) / scale
        )
    for row in informality_tukey(spark, data_dir).collect():
        assert row.p_ajustada == pytest.approx(
            np.mean(simulated_ranges[row.territorio_id] > row.q), abs=0.004
        )
        assert row.significativo == (row.p_ajustada < 0.05)


def test_anova_is_numerically_stable_with_large_offsets(spark):
    rows = [
        (1, group, 1e12 + value)
        for group, values in {"a": (1, 2, 3), "b": (5, 6, 7)}.items()
        for value in values
    ]
    result_df = one_way_anova(
        spark.createDataFrame(rows, "key int, name string, value double"),
        ["key"],
        "name",
        "value",
    )
    assert collect_sorted_tuples(
        result_df, "sc_entre", "sc_dentro", "alta", "baja"
    ) == [(pytest.approx(24), pytest.approx(4), "b", "a")]


def test_tukey_compares_each_pair_once_across_blocks(spark):
    df = spark.range(300).selectExpr(
        "1 as key", "id % 150 as name", "double(id) as value"
    )
    pairs = collect_sorted_tuples(
        tukey_comparisons(df, ["key"], "name", "value"), "name_a", "name_b"
    )
    assert pairs == list(combinations(range(150), 2))
