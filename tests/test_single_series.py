"""Test that operators called without grouping keys treat the input as a single group."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from jornada.operators import series, summaries, variance
from jornada.operators.interpolation import repair_series
from jornada.plans.microdata.national import survey_national_series
from tests.odd_tables import make_unemployment_rate
from tests.support import assert_same_table, month, collect_sorted_tuples

OPERATORS = {
    "calendar change": lambda df, keys: df.select(
        "fecha", series.change_over_calendar_year("y", keys).alias("d")
    ),
    "gaps": series.gaps,
    "pack": lambda df, keys: series.collect_series(df, keys, "y"),
    "repair": lambda df, keys: repair_series(df, keys, "line", {"y": (9.5, 13.0)}),
    "describe": lambda df, keys: summaries.describe(df, keys, "y"),
    "boxplot": lambda df, keys: summaries.boxplot(df, keys, "y"),
    "histogram": lambda df, keys: summaries.histogram(df, keys, "y"),
    "anova": lambda df, keys: variance.one_way_anova(df, keys, "year", "y"),
    "tukey": lambda df, keys: variance.tukey_comparisons(df, keys, "year", "y"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_without_keys_matches_single_group_result(spark, name):
    rows = [
        (index, month(index), index // 12, make_unemployment_rate(index))
        for index in range(30)
        if index != 7
    ]
    df = spark.createDataFrame(rows, "line long, fecha date, year int, y double")
    expected = (
        OPERATORS[name](df.withColumn("key", lit("only")), ["key"])
        .drop("key")
        .toArrow()
    )
    assert expected.num_rows > 0
    assert_same_table(OPERATORS[name](df, []).toArrow(), expected)


def test_national_series_is_written_with_reports(spark, odd_dir, output):
    month_count = survey_national_series(spark, odd_dir, output.root).count()

    def read_export(name: str):
        return spark.read.csv(output.latest(name), header=True, inferSchema=True)

    assert read_export("primary/national_series").count() == month_count
    expected_counts = {"summary": 3, "histogram": 30, "correlation": 9}
    assert {
        name: read_export(f"reports/national_series/{name}").count()
        for name in expected_counts
    } == expected_counts
    unemployment_df = read_export("reports/national_series/summary").filter(
        "indicador = 'tasa_desocupacion'"
    )
    assert collect_sorted_tuples(
        read_export("reports/national_series/monthly_profile").agg(F.sum("n"))
    ) == collect_sorted_tuples(unemployment_df, "n")
