"""Test the generic operators against brute-force reference implementations on random data."""

import random
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from jornada.operators import columns, quality, quantiles, ranking, summaries
from jornada.operators.batches import SLICE_BYTES, slice_batches, small_batches
from jornada.operators.interpolation import repair_series
from jornada.operators.joins import null_safe_join, lookup_join
from jornada.sources.schemas import DATE, DOUBLE, INT, schema
from tests.support import NAN, month, collect_sorted_tuples


def test_repair_series_matches_pandas_interpolate_then_deduplicate(spark):
    rng = random.Random(1)
    choices = [None, NAN, 99.0, 6.0, 9.5, 14.0, 21.0]
    rows = [
        (rng.randrange(150), month(rng.randrange(6)), line, rng.choice(choices))
        for line in range(1500)
    ]
    expected = []
    for key, series in pd.DataFrame(
        rows, columns=["key", "fecha", "line", "rate"]
    ).groupby("key"):
        series = series.sort_values(["fecha", "line"], ignore_index=True)
        if (series.rate > 25).any():
            series["rate"] = series.rate.mask(series.rate > 25).interpolate()
        expected += series.drop_duplicates("fecha").rate.tolist()

    df = spark.createDataFrame(rows, "key int, fecha date, line int, rate double")
    repaired = collect_sorted_tuples(
        repair_series(df, ["key"], "line", {"rate": (5, 25)})
    )
    assert [
        NAN if rate is None else rate for _, _, rate, _ in repaired
    ] == pytest.approx(expected, nan_ok=True)
    assert sum(count for *_, count in repaired) == len(rows)


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(2)
    return {
        None: [1.0, 2.0],
        "constant": [0.1] * 7,
        "crowded": 1e6 + rng.random(501) / 1e3,
        "long tail": rng.lognormal(13, 2, 3000),
        "mixed signs": [*rng.normal(0, 1e4, 400), 0.0, -0.0],
        "single": [5.0],
        "ties": [*[1e6] * 900, *rng.integers(1, 10**7, 300)],
    }


@pytest.fixture(scope="module")
def grouped_rows(spark, groups):
    rows = [
        (key, float(value), time)
        for key, values in groups.items()
        for time, value in enumerate(values)
    ]
    return spark.createDataFrame(
        [*rows, ("single", None, 1)], "key string, value double, time int"
    )


@pytest.mark.parametrize(
    "describe",
    [summaries.describe, lambda *args: summaries.describe_series(*args, "time")],
)
def test_describe_matches_numpy(describe, groups, grouped_rows):
    result = describe(grouped_rows, ["key"], "value").collect()
    assert len(result) == len(groups)
    for row in result:
        values = np.array(groups[row.key])
        expected_stddev = pytest.approx(values.std(ddof=1)) if len(values) > 1 else None
        assert row[1:4] == (len(values), pytest.approx(values.mean()), expected_stddev)
        assert row[4:9] == pytest.approx(
            np.percentile(values, [0, 25, 50, 75, 100]), rel=1e-14
        )


def test_quantiles_stay_exact_when_groups_are_split_repeatedly(
    spark, groups, grouped_rows
):
    unbounded = [-np.inf, *np.arange(99.0), np.inf]
    df = grouped_rows.union(
        spark.createDataFrame([("unbounded", float(value), 0) for value in unbounded])
    )
    counts_df = quantiles.value_counts(df, ["key"], "value")
    result = quantiles.exact_quantiles(
        counts_df, ["key"], "value", {"low": 0.1, "middle": 0.5}, max_sorted=8
    ).collect()
    assert len(result) == len(groups) + 1
    for row in result:
        expected = np.quantile(groups.get(row.key, unbounded), [0.1, 0.5])
        assert (row.low, row.middle) == pytest.approx(expected, rel=1e-14)


@pytest.mark.parametrize("boxplot", [summaries.boxplot, summaries.boxplot_series])
def test_boxplot_matches_numpy(boxplot, groups, grouped_rows):
    result = boxplot(grouped_rows, ["key"], "value").collect()
    assert len(result) == len(groups)
    for row in result:
        values = np.array(groups[row.key])
        q1, q3 = np.percentile(values, [25, 75])
        inliers = values[
            (values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))
        ]
        expected = (
            min(inliers.min(), q1),
            max(inliers.max(), q3),
            len(values) - len(inliers),
        )
        assert (row.bigote_inf, row.bigote_sup, row.atipicos) == pytest.approx(
            expected, rel=1e-14
        )


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    df = spark.createDataFrame(
        [(1, value) for value in (40.1, 40.1, 40.2, 40.3, 40.6)],
        "key int, value double",
    )
    assert collect_sorted_tuples(
        summaries.boxplot_series(df, ["key"], "value"), "bigote_sup", "atipicos"
    ) == [(40.6, 0)]


def test_value_on_bin_edge_goes_to_upper_bin(spark):
    df = spark.createDataFrame(
        [(1, round(8 + step / 10, 1)) for step in range(11)], "key int, value double"
    )
    assert [
        n
        for _, n in collect_sorted_tuples(
            summaries.histogram(df, ["key"], "value"), "bin", "n"
        )
    ] == [1] * 9 + [2]


@pytest.mark.parametrize("block_size", [1, 7, 10_000])
def test_out_of_order_count_is_independent_of_block_size(spark, block_size):
    rng = random.Random(3)
    rows = [(rng.randrange(3), line, rng.randrange(10)) for line in range(-50, 400, 3)]
    expected = [
        (key, sum(b < a for a, b in pairwise(v for k, _, v in rows if k == key)))
        for key in range(3)
    ]
    df = spark.createDataFrame(rows, "key int, line bigint, value int")
    assert (
        collect_sorted_tuples(
            quality.count_out_of_order_rows(df, ["key"], "line", "value", block_size)
        )
        == expected
    )


@pytest.mark.parametrize(("data_type", "later"), [("double", 1.0), ("string", "a")])
def test_keep_first_per_key_preserves_nulls_in_first_row(spark, data_type, later):
    df = spark.createDataFrame(
        [(None, 2, later), (None, 1, None)], f"key int, line int, value {data_type}"
    )
    assert collect_sorted_tuples(
        ranking.keep_first_per_key(df, ["key"], ["line"], count_as="rows")
    ) == [(None, 1, None, 2)]


def test_ties_share_a_rank(spark):
    df = spark.createDataFrame(
        [(1, value) for value in (9.0, 9.0, 7.0, None, 3.0)], "key int, value double"
    )
    assert collect_sorted_tuples(ranking.descending_ranks(df, ["key"], "value")) == [
        (1, 3.0, 4),
        (1, 7.0, 3),
        (1, 9.0, 1),
    ]


def test_null_safe_join_matches_null_keys(spark):
    df = spark.createDataFrame([(None, "a"), (1, "b")], "key int, value string")
    assert collect_sorted_tuples(
        null_safe_join(df, df.groupBy("key").count(), ["key"])
    ) == [(None, "a", 1), (1, "b", 1)]


@pytest.mark.parametrize("max_broadcast_rows", [1, 100])
def test_lookup_join_preserves_row_count(spark, max_broadcast_rows):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "code string")
    dimension_df = spark.createDataFrame(
        [("a", 2), ("a", 1), (None, 3)], "code string, id int"
    )
    assert collect_sorted_tuples(
        lookup_join(df, dimension_df, ["code"], "id", max_broadcast_rows)
    ) == [(None, None), ("a", 1), ("b", None)]


def test_conform_to_schema_renames_casts_and_adds_missing_columns(spark):
    df = spark.createDataFrame([("2.0", "n/d", "x")], [" Mes ", "TASA Anual", "extra"])
    target_schema = schema(tasa_anual=DOUBLE, mes=INT, fecha=DATE)
    conformed_df = columns.conform_to_schema(df, target_schema)
    assert (conformed_df.schema, collect_sorted_tuples(conformed_df)) == (
        target_schema,
        [(None, 2, None)],
    )


def test_audits_report_zero_counts_for_empty_table(spark):
    df = spark.range(0)
    audits = [
        quality.audit_unique_key(df, "rule", ["id"]),
        quality.audit_foreign_key(df, "rule", ["id"], df),
        quality.audit_checks(df, {"rule": col("id") < 0}),
    ]
    assert [
        collect_sorted_tuples(audit, "regla", "filas", "violaciones")
        for audit in audits
    ] == [[("rule", 0, 0)]] * 3


def test_arrow_batch_size_is_bounded_for_large_rows(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    df = spark.range(300, numPartitions=1).selectExpr("repeat('x', 100000) as text")
    with small_batches(spark):
        assert (
            max(
                row.bytes
                for row in df.mapInArrow(get_batch_sizes, "bytes long").collect()
            )
            < 8 << 20
        )
    assert df.mapInArrow(get_batch_sizes, "bytes long").count() == 1
    slice_sizes = df.mapInArrow(
        lambda batches: get_batch_sizes(slice_batches(batches)), "bytes long"
    ).collect()
    assert (
        max(row.bytes for row in slice_sizes) <= SLICE_BYTES
        and sum(row.bytes for row in slice_sizes) >= 30_000_000
    )
