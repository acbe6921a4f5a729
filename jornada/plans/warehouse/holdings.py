"""Table providers for views and checks, backed by either the raw inputs or a loaded warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jornada.domain import LINE_ID, MONTH, NATIONAL, RATES, TERRITORY, TOTAL
from jornada.plans.enrolments.cleaning import unpivot_by_year
from jornada.plans.informality import sheets
from jornada.plans.warehouse.tables import BULLETIN_SOURCE, Warehouse
from jornada.sources.inputs import read_optional, read_table
from jornada.sources.outputs import Output


class RawTableProvider:
    """Derives each table from the raw inputs in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir

    def rate_lines(self) -> DataFrame:
        return self._read("monthly_rates")

    def forecasts(self) -> DataFrame:
        return self._read("stored_forecasts")

    def forecasts_if_any(self) -> DataFrame | None:
        return read_optional(self._spark, self._data_dir, "stored_forecasts")

    def cities(self) -> DataFrame:
        return self._read("cities")

    def yearly_enrolments(self) -> DataFrame:
        return unpivot_by_year(self._read("enrolments"))

    def informality(self) -> DataFrame:
        return sheets.build_informality_facts(self._read("sheet_cells"))

    def informality_rates(self) -> DataFrame:
        return sheets.deduplicate_readings(
            sheets.extract_rate_readings(self._read("sheet_cells"))
        )

    def informal_workers(self) -> DataFrame:
        return sheets.build_informality_facts(
            self._read("sheet_cells").filter(col("sheet") == sheets.SEX_SHEET)
        )

    def _read(self, name: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, name)


class WarehouseTableProvider:
    """Provides the same tables as ``RawTableProvider``, read from a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def rate_lines(self) -> DataFrame:
        """Return the labour fact table's total-population bulletin rates, joined to the calendar for their month."""
        return (
            self._warehouse.labour.read()
            .filter(
                (col("fuente") == BULLETIN_SOURCE)
                & (col("sexo") == TOTAL)
                & (col("zona") == TOTAL)
            )
            .join(self._warehouse.periods(), "id_periodo")
            .select(col("id_origen").alias(LINE_ID), TERRITORY, MONTH, *RATES)
        )

    def forecasts(self) -> DataFrame:
        return self._warehouse.forecasts.read()

    forecasts_if_any = forecasts

    def cities(self) -> DataFrame:
        return self._warehouse.cities.read()

    def yearly_enrolments(self) -> DataFrame:
        return self._warehouse.demand.read().withColumnRenamed(
            "sector_economico", "nivel"
        )

    def informality(self) -> DataFrame:
        return self._warehouse.informality.read()

    def informality_rates(self) -> DataFrame:
        return self.informality().filter(col("sexo") == TOTAL)

    def informal_workers(self) -> DataFrame:
        return self.informality().filter(col("sexo") != TOTAL)


TableProvider = RawTableProvider | WarehouseTableProvider


def get_table_provider(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> TableProvider:
    """Return a provider for the warehouse in the output directory ``warehouse_dir`` if set, else for ``data_dir``."""
    return (
        WarehouseTableProvider(open_warehouse(spark, warehouse_dir))
        if warehouse_dir
        else RawTableProvider(spark, data_dir)
    )


def open_warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    """Open a loaded warehouse. Raise if there is none, so a mistyped path is not treated as an empty warehouse."""
    warehouse = Warehouse(Output(spark, output_dir))
    if not (warehouse.calendar.has_rows() or warehouse.forecasts.has_rows()):
        raise FileNotFoundError(f"No warehouse has been loaded in {output_dir}")
    return warehouse


def get_city_rates(provider: TableProvider) -> DataFrame:
    """Return city-level informality rates, excluding the national aggregate."""
    return provider.informality_rates().filter(col("ciudad") != NATIONAL)
