"""End-to-end rebuild from the raw sources: validate, parse, load, forecast."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, lit

from jornada.domain import CALENDAR_YEARS, LINE_ID, MONTH, TERRITORY
from jornada.operators.joins import null_safe_join
from jornada.plans.bulletins.series import publish_bulletin_series
from jornada.plans.forecasting.publishing import forecast_run, publish_run
from jornada.plans.lake.validation import publish_validation
from jornada.plans.warehouse import facts
from jornada.plans.warehouse.dimensions import load_calendar
from jornada.plans.warehouse.holdings import WarehouseTableProvider
from jornada.plans.warehouse.tables import Warehouse
from jornada.session import run_concurrently, materialize
from jornada.sources.inputs import read_lake, read_table
from jornada.sources.outputs import Output

_SOURCES = ("bulletin_pages", "sheet_cells", "enrolments")

# The parsed series has one row per month, so all its rows can share an ID. Using the maximum value lets a
# series file loaded into the same warehouse take precedence, as it does in the monthly refresh.
_BULLETIN_ROW_ID = 2**63 - 1


def end_to_end_rebuild(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: tuple[int, int] = CALENDAR_YEARS,
) -> DataFrame:
    """Validate the lake, parse the bulletins, load the warehouse and forecast; return row counts per territory.

    Territories with validation errors are skipped. Each stage reads the previous stage's stored output and
    writes idempotently, so an interrupted run can safely be rerun. If the forecasts cannot be stored, they
    are saved as CSV and the job fails.
    """
    output = Output(spark, output_dir)
    warehouse = Warehouse(output, years)
    raw_tables = {name: read_table(spark, data_dir, name) for name in _SOURCES}
    raw_tables["lake_files"] = read_lake(spark, data_dir)

    validation_reports = publish_validation(raw_tables["lake_files"], output).read()
    invalid_territories = materialize(
        validation_reports.filter(~col("resumen.listo_para_f3")).select(TERRITORY)
    )

    def exclude_invalid_territories(table_name: str) -> DataFrame:
        return null_safe_join(
            raw_tables[table_name], invalid_territories, [TERRITORY], "left_anti"
        )

    def parse_load_and_forecast() -> None:
        series = publish_bulletin_series(
            exclude_invalid_territories("bulletin_pages"), output
        ).read()
        facts.load_rates(warehouse, series.withColumn(LINE_ID, lit(_BULLETIN_ROW_ID)))
        publish_run(
            warehouse,
            forecast_run(WarehouseTableProvider(warehouse).rate_lines()),
            required=True,
        )

    load_calendar(warehouse)
    run_concurrently(
        spark,
        parse_load_and_forecast,
        lambda: facts.load_informality(
            warehouse, exclude_invalid_territories("sheet_cells")
        ),
        lambda: facts.load_enrolments(
            warehouse, exclude_invalid_territories("enrolments")
        ),
    )

    territories = reduce(
        DataFrame.union, (df.select(TERRITORY) for df in raw_tables.values())
    )
    return _count_stored_rows(warehouse, territories, invalid_territories)


def _count_stored_rows(
    warehouse: Warehouse, territories: DataFrame, invalid_territories: DataFrame
) -> DataFrame:
    stored_tables = {
        "hechos_tasas": WarehouseTableProvider(warehouse)
        .rate_lines()
        .select(TERRITORY),
        "hechos_informalidad": warehouse.informality.read().select(TERRITORY),
        "hechos_inscritos": warehouse.demand.read().select(TERRITORY),
        "predicciones": warehouse.forecasts.read().select(TERRITORY, MONTH),
    }
    dfs_by_name = {"raw": territories, "blocked": invalid_territories, **stored_tables}
    tagged_dfs = [df.withColumn("part", lit(name)) for name, df in dfs_by_name.items()]
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            tagged_dfs,
        )
        .groupBy(TERRITORY)
        .agg(
            bool_and(col("part") != "blocked").alias("listo"),
            *(count_if(col("part") == name).alias(name) for name in stored_tables),
            F.min(MONTH).alias("primera_prediccion"),
        )
    )
