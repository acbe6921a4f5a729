"""Test physical plan properties that only matter at scale and are not visible in query results."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from jornada.catalog import JOBS
from jornada.operators.joins import null_safe_join, lookup_join
from jornada.plans.series.cleaning import clean_series
from jornada.sources.inputs import read_table


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def configure(spark):
    """Override Spark SQL settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(**settings):
        for name, value in settings.items():
            key = f"spark.sql.{name.replace('_', '.')}"
            original_conf[key] = spark.conf.get(key)
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize(
    "job",
    [
        "feature_matrix",
        "income_describe",
        "informality_tukey",
        "rates_histogram",
        "warehouse_constraint_audit",
    ],
)
def test_no_cross_joins_or_row_at_a_time_udfs(spark, odd_dir, plan, job):
    assert not re.search(
        "CartesianProduct|NestedLoop|BatchEvalPython", plan(JOBS[job](spark, odd_dir))
    )


def test_scans_prune_columns_and_push_down_filters(spark, odd_dir, plan):
    assert "contenido" not in plan(
        JOBS["catalog_download_plan"](spark, odd_dir), "formatted"
    )
    plan_text = plan(JOBS["survey_labour_rates"](spark, odd_dir), "formatted")
    assert (
        "GreaterThanOrEqual(p6040,15)" in plan_text
        and "In(carpeta" in plan_text
        and "inglabo" not in plan_text
    )


@pytest.mark.parametrize(
    "job", ["rates_yoy_change", "rates_lags_and_moving_means", "holdout_split"]
)
def test_series_windows_share_one_sort_after_monthly_aggregation(
    spark, odd_dir, plan, job
):
    plan_nodes = re.findall(
        r"- (Window|Sort|Exchange|HashAggregate)\b", plan(JOBS[job](spark, odd_dir))
    )
    assert plan_nodes == [
        "Window",
        "Sort",
        "Exchange",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]


def test_cleaning_sorts_each_series_once(spark, odd_dir, plan):
    assert (
        plan(clean_series(read_table(spark, odd_dir, "monthly_rates"))).count("- Sort ")
        == 1
    )


@pytest.mark.parametrize(
    ("job", "fits"),
    [("forecast_rolling_backtest", 1), ("forecast_evaluation_view", 2)],
)
def test_no_model_is_fitted_twice(spark, odd_dir, plan, job, fits):
    assert (
        len(re.findall(r"_(?:fit|predict)_batch\(", plan(JOBS[job](spark, odd_dir))))
        == fits
    )


def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir, plan):
    assert "TakeOrderedAndProject" in plan(JOBS["top_occupations"](spark, odd_dir))
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan(JOBS["occupation_year_comparison"](spark, odd_dir)),
    )


def test_join_to_aggregate_splits_skewed_partition(spark, plan, configure):
    configure(
        autoBroadcastJoinThreshold="-1",
        shuffle_partitions="16",
        adaptive_advisoryPartitionSizeInBytes="10k",
        adaptive_skewJoin_skewedPartitionThresholdInBytes="10k",
    )
    df = spark.range(60_000, numPartitions=4).selectExpr(
        "if(id % 2 = 0, 0, id % 1000) as key", "hash(id) as value"
    )
    joined_df = null_safe_join(
        df, df.groupBy("key").agg(F.max("value").alias("top")), ["key"]
    )
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan(joined_df)


def test_lookup_join_broadcasts_dimension_only_within_row_limit(spark, plan, configure):
    configure(autoBroadcastJoinThreshold="-1")
    df = spark.range(5)
    dimension_df = spark.range(10).withColumn("rank", col("id"))
    assert "Broadcast" in plan(
        lookup_join(df, dimension_df, ["id"], "rank", max_broadcast_rows=10)
    )
    assert "Broadcast" not in plan(
        lookup_join(df, dimension_df, ["id"], "rank", max_broadcast_rows=9)
    )
