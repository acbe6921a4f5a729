"""Unweighted labour income distribution for people with a positive income."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from jornada.domain import SURVEY_YEARS
from jornada.functions.labels import SEXES, ZONES, code_label
from jornada.operators.columns import stack
from jornada.operators.quantiles import approximate_percentiles
from jornada.operators.summaries import boxplot, describe
from jornada.operators.variance import one_way_anova
from jornada.plans.microdata.people import (
    deduplicate_persons,
    is_positive,
    survey_year,
    with_department,
)
from jornada.sources.inputs import read_table

INCOME = "inglabo"
PERCENTILES = (10, 25, 50, 75, 90, 99)


def select_earners(
    records: DataFrame, years: Sequence[int], *columns: Column | str
) -> DataFrame:
    """Return one row per person with a positive income in ``years``, with the income and the given columns."""
    return deduplicate_persons(
        records.filter(is_positive(INCOME)), INCOME, *columns, years=years
    )


def income_describe(
    spark: SparkSession, data_dir: str, years: Sequence[int] = SURVEY_YEARS
) -> DataFrame:
    """Compute summary statistics of income by department and sex, with exact quartiles."""
    sex = code_label(col("p6020"), SEXES).alias("sexo")
    earners = select_earners(
        _read_with_department(spark, data_dir), years, "id_departamento", sex
    )
    return describe(earners, ["id_departamento", "sexo"], INCOME)


def income_boxplot(
    spark: SparkSession, data_dir: str, years: Sequence[int] = SURVEY_YEARS
) -> DataFrame:
    """Compute box-plot statistics and the outlier count of income per year and economic sector."""
    records = read_table(spark, data_dir, "survey_persons").filter(
        col("rama2d").isNotNull()
    )
    return boxplot(
        select_earners(records, years, survey_year().alias("anio"), "rama2d"),
        ["anio", "rama2d"],
        INCOME,
    )


def income_quantiles_approx(
    spark: SparkSession, data_dir: str, years: Sequence[int] = SURVEY_YEARS
) -> DataFrame:
    """Estimate income percentiles per year and department in one pass, with a rank error of at most 0.01%."""
    earners = select_earners(
        _read_with_department(spark, data_dir),
        years,
        survey_year().alias("anio"),
        "id_departamento",
    )
    return approximate_percentiles(
        earners, ["anio", "id_departamento"], INCOME, PERCENTILES
    )


def income_anova(
    spark: SparkSession, data_dir: str, years: Sequence[int] = SURVEY_YEARS
) -> DataFrame:
    """Test whether mean income differs by department, sex, zone, education or sector, all in one pass.

    A person without a valid code for a factor is excluded from that factor only.
    """
    factors = {
        "departamento": col("id_departamento"),
        "sexo": when(col("p6020").isin(*SEXES), col("p6020")),
        "zona": when(col("clase").isin(*ZONES), col("clase")),
        "educacion": col("p6210"),
        "rama": col("rama2d"),
    }
    factor_columns = [code.alias(name) for name, code in factors.items()]
    earners = select_earners(
        _read_with_department(spark, data_dir), years, *factor_columns
    )
    observations = stack(
        earners,
        [INCOME],
        "factor",
        {name: {"nivel": col(name).cast("bigint")} for name in factors},
    )
    all_factors = spark.range(1, numPartitions=1).select(
        explode(lit(list(factors))).alias("factor")
    )
    return (
        all_factors.join(
            one_way_anova(observations, ["factor"], "nivel", INCOME), "factor", "left"
        )
        .fillna({"k": 0, "n": 0})
        .select(
            "factor", "k", "n", "sc_entre", "sc_dentro", "f", F.round("p", 6).alias("p")
        )
    )


def _read_with_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_department(
        read_table(spark, data_dir, "survey_persons"),
        read_table(spark, data_dir, "departments"),
    )
