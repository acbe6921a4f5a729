"""Star schema tables: three dimensions, three fact tables and the published forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import TimestampType

from jornada.domain import CALENDAR_YEARS, MONTH, SURVEY_YEARS, TERRITORY
from jornada.sources.outputs import Output
from jornada.sources.schemas import (
    DATE,
    DOUBLE,
    INPUT_SCHEMAS,
    INT,
    LONG,
    RATE_COLUMNS,
    STRING,
    schema,
)
from jornada.sources.tables import AppendOnlyTable, ReplaceableTable, Table

# Values of the ``fuente`` column, which identifies the source of each fact.
BULLETIN_SOURCE = "DANE_BOLETIN"
SURVEY_SOURCE = "GEIH"
ENROLMENT_SOURCE = "SENA"
WORKBOOK_SOURCE = "DANE_GEIH_EISS"

# Partition survey facts by month and the much smaller sources by year. The value is the partition's first period ID.
_PERIOD_PARTITION = {
    "tramo": f"if(fuente = '{SURVEY_SOURCE}', id_periodo, id_periodo - pmod(id_periodo - 1, 12))"
}
_LINEAGE_COLUMNS = {"fecha_carga": TimestampType(), "fuente": STRING}

CALENDAR_SCHEMA = schema(
    id_periodo=INT, anio=INT, mes=INT, trimestre=INT, fecha_inicio=DATE
)
# ``id_origen`` is the row's ID in its source: the line ID for a series or the person ID for the survey.
LABOUR_FACT_SCHEMA = schema(
    id_origen=LONG,
    territorio_id=LONG,
    id_periodo=INT,
    id_departamento=LONG,
    sexo=STRING,
    grupo_edad=STRING,
    zona=STRING,
    nivel_educativo=STRING,
    rama_actividad=STRING,
    posicion_ocupacional=STRING,
    **RATE_COLUMNS,
    tasa_formalidad=DOUBLE,
    tasa_informalidad=DOUBLE,
    ingreso_laboral=DOUBLE,
    afiliacion_seg_social=DOUBLE,
    variacion_anual_td=DOUBLE,
    **_LINEAGE_COLUMNS,
)
DEMAND_FACT_SCHEMA = schema(
    fila_id=LONG,
    territorio_id=LONG,
    anio=INT,
    id_periodo=INT,
    id_departamento=LONG,
    ocupacion=STRING,
    sector_economico=STRING,
    inscritos=LONG,
    vacantes=LONG,
    **_LINEAGE_COLUMNS,
)
INFORMALITY_FACT_SCHEMA = schema(
    territorio_id=LONG,
    id_periodo=INT,
    fecha=DATE,
    ciudad=STRING,
    sexo=STRING,
    tasa_informalidad=DOUBLE,
    ocupados_total=DOUBLE,
    ocupados_formal=DOUBLE,
    ocupados_informal=DOUBLE,
    libro_id=LONG,
    **_LINEAGE_COLUMNS,
)


class Warehouse:
    """The tables under ``warehouse/`` in an output directory, each with a key that makes its loads idempotent.

    Loads are limited to the months in the inclusive range ``years`` and the survey directories for ``survey_years``.
    """

    def __init__(
        self,
        output: Output,
        years: tuple[int, int] = CALENDAR_YEARS,
        survey_years: Sequence[int] = SURVEY_YEARS,
    ):
        self.output = output
        self.years = years
        self.survey_years = survey_years
        self.tables: dict[str, Table] = {}

        def add_table(table_cls: type[Table], name: str, *table_args):
            self.tables[name] = table_cls(
                output.spark, output.path(f"warehouse/{name}"), *table_args
            )
            return self.tables[name]

        self.calendar = add_table(
            AppendOnlyTable, "dim_periodo", CALENDAR_SCHEMA, ["anio", "mes"]
        )
        self.departments = add_table(
            AppendOnlyTable,
            "dim_departamento",
            INPUT_SCHEMAS["departments"],
            ["codigo_dane"],
        )
        self.cities = add_table(
            AppendOnlyTable,
            "dim_ciudad",
            INPUT_SCHEMAS["cities"],
            [TERRITORY, "ciudad"],
        )
        labour_key = ["fuente", TERRITORY, "id_periodo", "id_origen"]
        labour_partitioning = ["fuente", *_PERIOD_PARTITION], _PERIOD_PARTITION
        self.labour = add_table(
            AppendOnlyTable,
            "fact_mercado_laboral",
            LABOUR_FACT_SCHEMA,
            labour_key,
            *labour_partitioning,
        )
        self.demand = add_table(
            AppendOnlyTable,
            "fact_demanda_sena",
            DEMAND_FACT_SCHEMA,
            [TERRITORY, "fila_id", "anio"],
        )
        informality_args = (
            INFORMALITY_FACT_SCHEMA,
            [TERRITORY, "id_periodo", "ciudad", "sexo"],
            [*_PERIOD_PARTITION],
            _PERIOD_PARTITION,
        )
        self.informality = add_table(
            AppendOnlyTable, "fact_informalidad", *informality_args
        )
        self.forecasts = add_table(
            ReplaceableTable,
            "prediccion_td",
            INPUT_SCHEMAS["stored_forecasts"],
            [TERRITORY, "modelo"],
        )

    def create(self) -> None:
        for table in self.tables.values():
            table.create()

    def periods(self) -> DataFrame:
        """Return a broadcast ``id_periodo``-to-month lookup. The calendar's key limits it to twelve rows per year."""
        return broadcast(
            self.calendar.read().select("id_periodo", col("fecha_inicio").alias(MONTH))
        )

    def register_views(self) -> None:
        """Register the current snapshot of each table as a temp view of the same name, for use in ``spark.sql``."""
        for name, table in self.tables.items():
            table.read().createOrReplaceTempView(name)
