"""Export the dashboard's views from the warehouse."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from jornada.domain import CALENDAR_YEARS, INFORMALITY, TERRITORY, UNEMPLOYMENT
from jornada.plans.enrolments.demand import compute_skill_level_shares
from jornada.plans.forecasting.publishing import import_earlier_runs
from jornada.plans.informality.analysis import compare_cities
from jornada.plans.informality.views import join_city_coordinates, compute_yearly_trend
from jornada.plans.reports.views import (
    union_history_and_forecast,
    build_yearly_overview,
)
from jornada.plans.warehouse.facts import load_inputs
from jornada.plans.warehouse.holdings import (
    WarehouseTableProvider,
    get_city_rates,
    open_warehouse,
)
from jornada.plans.warehouse.tables import Warehouse
from jornada.session import run_concurrently
from jornada.sources.outputs import Output


def export_dashboard(
    warehouse: Warehouse, output: Output, file_format: str = "parquet"
) -> DataFrame:
    """Write each view in full to ``dashboard/<view>`` and return per-territory control totals from the written files."""
    provider = WarehouseTableProvider(warehouse)
    # View name -> (DataFrame, measure column summed in its control totals).
    views = {
        "panorama": (
            build_yearly_overview(provider.rate_lines(), provider.informality_rates()),
            UNEMPLOYMENT,
        ),
        "mapa": (
            join_city_coordinates(get_city_rates(provider), provider.cities()),
            INFORMALITY,
        ),
        "informalidad": (compute_yearly_trend(provider.informality()), "tasa_promedio"),
        "demanda": (
            compute_skill_level_shares(provider.yearly_enrolments()),
            "inscritos",
        ),
        "prediccion": (
            union_history_and_forecast(provider.rate_lines(), provider.forecasts()),
            "valor",
        ),
        "anova": (compare_cities(get_city_rates(provider)), "f"),
    }
    write_tasks = (
        partial(getattr(output, file_format), f"dashboard/{name}", df)
        for name, (df, _) in views.items()
    )
    exports = dict(zip(views, run_concurrently(output.spark, *write_tasks)))
    output.report(
        "warehouse_dashboard_export",
        rows_written={name: export.count for name, export in exports.items()},
    )

    measure_dfs = (
        exports[name]
        .read()
        .select(
            TERRITORY,
            lit(name).alias("vista"),
            col(measure).cast("double").alias("value"),
        )
        for name, (_, measure) in views.items()
    )
    aggregations = [
        count("*").alias("filas"),
        count("value").alias("con_valor"),
        F.sum("value").alias("suma"),
    ]
    return (
        reduce(DataFrame.union, measure_dfs)
        .groupBy(TERRITORY, "vista")
        .agg(*aggregations)
    )


def warehouse_dashboard_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
    years: tuple[int, int] = CALENDAR_YEARS,
    file_format: str = "parquet",
) -> DataFrame:
    """Export the dashboard's six views from the warehouse, and return control totals read back from the files.

    If ``warehouse_dir`` is set, that warehouse is exported as is. Otherwise ``data_dir`` is loaded first.
    """
    output = Output(spark, output_dir)
    if warehouse_dir:
        return export_dashboard(
            open_warehouse(spark, warehouse_dir), output, file_format
        )
    warehouse = load_inputs(
        Warehouse(output, years),
        data_dir,
        "cities",
        "enrolments",
        "monthly_rates",
        "sheet_cells",
    )
    import_earlier_runs(warehouse, data_dir)
    return export_dashboard(warehouse, output, file_format)
