"""Dashboard views of informality: city ranking, city map, gap by sex and yearly trend."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, max_by, when, year

from jornada.domain import INFORMALITY, MONTH, TERRITORY
from jornada.functions.numbers import percent
from jornada.functions.text import spelling_key
from jornada.operators.joins import null_safe_join
from jornada.operators.ranking import descending_ranks, keep_first_per_key
from jornada.plans.informality import sheets
from jornada.plans.warehouse.holdings import get_city_rates, get_table_provider
from jornada.session import materialize


def rank_cities_for_latest_year(facts: DataFrame, cities: DataFrame) -> DataFrame:
    """Rank each territory's latest-year facts by rate, keeping only exact name matches in the city dimension."""
    facts_with_year = facts.select(
        TERRITORY, "ciudad", MONTH, "sexo", INFORMALITY, year(MONTH).alias("anio")
    )
    latest_years = facts_with_year.groupBy(TERRITORY).agg(F.max("anio").alias("anio"))
    matched = null_safe_join(
        facts_with_year, latest_years, [TERRITORY, "anio"], "left_semi"
    ).join(cities.select(TERRITORY, "ciudad", "id_ciudad"), [TERRITORY, "ciudad"])
    ranked = null_safe_join(
        matched,
        descending_ranks(matched, [TERRITORY], INFORMALITY),
        [TERRITORY, INFORMALITY],
        "left",
    )
    return ranked.select(
        TERRITORY, "id_ciudad", "ciudad", MONTH, "sexo", INFORMALITY, "puesto"
    )


def join_city_coordinates(rates: DataFrame, cities: DataFrame) -> DataFrame:
    """Join each city's latest rate to the coordinates of the first dimension row with the same normalized name."""
    join_keys = [TERRITORY, "spelling"]
    normalized_name = spelling_key("ciudad").alias("spelling")
    location_columns = ["id_ciudad", "latitud", "longitud", "region"]
    latest_rates = rates.groupBy(TERRITORY, "ciudad").agg(
        normalized_name,
        F.max(MONTH).alias(MONTH),
        max_by(INFORMALITY, MONTH).alias(INFORMALITY),
    )
    locations = keep_first_per_key(
        cities.select(TERRITORY, normalized_name, *location_columns),
        join_keys,
        ["id_ciudad"],
    )
    has_coordinates = col("latitud").isNotNull() & col("longitud").isNotNull()
    return latest_rates.join(locations, join_keys, "left").select(
        TERRITORY,
        "ciudad",
        MONTH,
        INFORMALITY,
        *location_columns,
        has_coordinates.alias("ubicada")
    )


def compute_rates_by_sex(workers: DataFrame) -> DataFrame:
    """Compute informality rates for men, women and both from the worker counts, per territory and month."""

    def aggregate_counts(sex: str) -> tuple[Column, Column]:
        matches_sex = col("sexo") == sex
        return F.max(when(matches_sex, col("ocupados_informal"))), F.max(
            when(matches_sex, col("ocupados_total"))
        )

    (informal_men, total_men), (informal_women, total_women) = map(
        aggregate_counts, sheets.SEX_LABELS
    )
    return (
        workers.groupBy(TERRITORY, MONTH)
        .agg(
            percent(informal_men, total_men).alias("tasa_hombres"),
            percent(informal_women, total_women).alias("tasa_mujeres"),
            percent(informal_men + informal_women, total_men + total_women).alias(
                "tasa_ambos"
            ),
        )
        .withColumn("brecha", F.round(col("tasa_hombres") - col("tasa_mujeres"), 4))
    )


def compute_yearly_trend(facts: DataFrame) -> DataFrame:
    """Compute the mean rate per city, sex and year, with the previous calendar year's mean (null if missing)."""
    series_keys = [TERRITORY, "ciudad", "sexo"]
    previous_year_window = (
        Window.partitionBy(*series_keys).orderBy("anio").rangeBetween(-1, -1)
    )
    return (
        facts.withColumn(
            "rate",
            coalesce(INFORMALITY, percent("ocupados_informal", "ocupados_total")),
        )
        .filter(col("rate").isNotNull())
        .groupBy(*series_keys, year(MONTH).alias("anio"))
        .agg(count("*").alias("meses"), avg("rate").alias("tasa_promedio"))
        .withColumn(
            "tasa_anio_anterior", F.max("tasa_promedio").over(previous_year_window)
        )
    )


def informality_latest_year(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank the informality facts of each territory's latest year, for cities in the city dimension."""
    provider = get_table_provider(spark, data_dir, warehouse_dir)
    return rank_cities_for_latest_year(
        materialize(provider.informality()), provider.cities()
    )


def informality_city_map(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Add coordinates to each city's latest rate by normalized name; cities without them are kept and flagged."""
    provider = get_table_provider(spark, data_dir, warehouse_dir)
    return join_city_coordinates(get_city_rates(provider), provider.cities())


def informality_sex_gap(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Derive the informality rates of men and women from the worker counts, and the gap between them."""
    return compute_rates_by_sex(
        get_table_provider(spark, data_dir, warehouse_dir).informal_workers()
    )


def informality_trend_view(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return yearly mean informality by city and sex, alongside the previous year's mean."""
    return compute_yearly_trend(
        get_table_provider(spark, data_dir, warehouse_dir).informality()
    )
