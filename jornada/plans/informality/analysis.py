"""Statistical comparison of informality rates between the cities of each territory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from jornada.domain import INFORMALITY, TERRITORY
from jornada.operators.summaries import boxplot_series
from jornada.operators.variance import one_way_anova, tukey_comparisons
from jornada.plans.warehouse.holdings import get_city_rates, get_table_provider


def compare_cities(rates: DataFrame) -> DataFrame:
    """Run a one-way ANOVA of informality rates across each territory's cities."""
    return one_way_anova(rates, [TERRITORY], "ciudad", INFORMALITY).select(
        TERRITORY,
        "k",
        "n",
        "sc_entre",
        "sc_dentro",
        "f",
        F.round("p", 6).alias("p"),
        "significativo",
        col("alta").alias("ciudad_alta"),
        col("baja").alias("ciudad_baja"),
        "brecha",
    )


def informality_anova(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Test whether a territory's cities differ in informality, and report the gap between the highest and lowest."""
    return compare_cities(
        get_city_rates(get_table_provider(spark, data_dir, warehouse_dir))
    )


def informality_tukey(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run Tukey's test on each pair of cities in a territory, adjusting for multiple comparisons."""
    rates = get_city_rates(get_table_provider(spark, data_dir, warehouse_dir))
    return tukey_comparisons(rates, [TERRITORY], "ciudad", INFORMALITY).select(
        TERRITORY,
        "ciudad_a",
        "ciudad_b",
        "media_a",
        "media_b",
        "diferencia",
        "q",
        "p_ajustada",
        "significativo",
    )


def informality_boxplot(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count of each city's informality rates."""
    return boxplot_series(
        get_city_rates(get_table_provider(spark, data_dir, warehouse_dir)),
        [TERRITORY, "ciudad"],
        INFORMALITY,
    )
