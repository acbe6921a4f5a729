"""Incremental batch loads into an existing warehouse."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from jornada.domain import CALENDAR_YEARS, INFORMALITY, MONTH, SURVEY_YEARS
from jornada.plans.warehouse.facts import load_delivery
from jornada.plans.warehouse.star import labour_measure
from jornada.plans.warehouse.tables import Warehouse
from jornada.sources.inputs import read_optional
from jornada.sources.outputs import Output

INPUT_TABLES = ("departments", "monthly_rates", "survey_persons", "sheet_cells")


def load_and_summarise(
    warehouse: Warehouse, batch: Mapping[str, DataFrame | None]
) -> DataFrame:
    """Load a batch and return fact totals by source and month: rows (``filas``), new rows (``nuevas``) and ``suma``.

    The totals are a snapshot of the warehouse after this load and are unaffected by later loads.
    """
    measures = [
        (warehouse.labour, labour_measure()),
        (warehouse.informality, col(INFORMALITY)),
    ]
    new_row_predicates = [table.written_after_now() for table, _ in measures]
    load_delivery(warehouse, batch)

    fact_dfs = (
        table.read(predicate == is_new).select(
            "fuente", "id_periodo", measure.alias("value"), lit(is_new).alias("new")
        )
        for (table, measure), predicate in zip(measures, new_row_predicates)
        for is_new in (False, True)
    )
    return (
        reduce(DataFrame.union, fact_dfs)
        .groupBy("fuente", "id_periodo")
        .agg(
            count("*").alias("filas"),
            count_if("new").alias("nuevas"),
            F.sum("value").alias("suma"),
        )
        .join(warehouse.periods(), "id_periodo")
        .select("fuente", MONTH, "filas", "nuevas", "suma")
    )


def warehouse_incremental_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: tuple[int, int] = CALENDAR_YEARS,
    survey_years: tuple[int, ...] = SURVEY_YEARS,
) -> DataFrame:
    """Append a batch's rates, survey and workbooks within the calendar ``years`` to a warehouse, and return the totals.

    Facts are append-only, and a load reads only the partitions that cover its months. Reloading old rows
    with a wider calendar backfills the months that the narrower one excluded.
    """
    warehouse = Warehouse(Output(spark, output_dir), years, survey_years)
    return load_and_summarise(
        warehouse, {name: read_optional(spark, data_dir, name) for name in INPUT_TABLES}
    )
