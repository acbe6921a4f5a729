"""Streaming upsert of city informality rates from workbook editions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by

from jornada.domain import CALENDAR_YEARS, INFORMALITY, MONTH, TERRITORY
from jornada.operators.joins import null_safe_join
from jornada.operators.ranking import keep_first_per_key
from jornada.plans.informality.sheets import (
    RATES_SHEET,
    WORKBOOK_ID,
    extract_rate_readings,
)
from jornada.sources.outputs import Output
from jornada.sources.schemas import DATE, DOUBLE, INT, LONG, STRING, schema
from jornada.sources.tables import AppendOnlyTable, ReplaceableTable
from jornada.streaming.base import TERRITORY_PARTITIONING, StreamJob, cached

_READING_COLUMNS = {
    "territorio_id": LONG,
    "fecha": DATE,
    "ciudad": STRING,
    "tasa_informalidad": DOUBLE,
}
EDITION_SCHEMA = schema(**_READING_COLUMNS, libro_id=LONG)
RATE_SCHEMA = schema(
    **_READING_COLUMNS, tasa_inicial=DOUBLE, libro_id=LONG, ediciones=INT
)
_UPSERT_KEY = [TERRITORY, MONTH, "ciudad"]


class InformalityUpsert(StreamJob):
    """Upsert each city's monthly rate with its values from the latest and the earliest edition.

    Each workbook must be contained in one file, but may arrive out of order or more than once. Readings from
    all editions are retained, and a batch reads only the affected partitions and rewrites only the affected rates.
    """

    name = "informality_upsert_stream"
    source = "sheet_cells"

    def __init__(self, output: Output, years: tuple[int, int] = CALENDAR_YEARS):
        super().__init__(output)
        self.years = years
        self.editions = AppendOnlyTable(
            self.spark,
            self.path("editions"),
            EDITION_SCHEMA,
            [*_UPSERT_KEY, WORKBOOK_ID],
            *TERRITORY_PARTITIONING
        )
        self.rates = ReplaceableTable(
            self.spark,
            self.path("rates"),
            RATE_SCHEMA,
            _UPSERT_KEY,
            *TERRITORY_PARTITIONING
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(col("sheet") == RATES_SHEET).drop("recibido")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = keep_first_per_key(
            extract_rate_readings(batch_df.distinct(), self.years),
            self.editions.key,
            ["row_idx", "col_idx"],
        )
        with cached(incoming_df) as readings_df:
            pruning_filter, _ = self.editions.reach(readings_df.select(*_UPSERT_KEY))
            inserted_count = self.editions.append_new(readings_df, pruning_filter)
            updates_df = (
                null_safe_join(
                    self.editions.read(pruning_filter),
                    readings_df,
                    _UPSERT_KEY,
                    "left_semi",
                )
                .groupBy(*_UPSERT_KEY)
                .agg(
                    max_by(INFORMALITY, WORKBOOK_ID).alias(INFORMALITY),
                    min_by(INFORMALITY, WORKBOOK_ID).alias("tasa_inicial"),
                    F.max(WORKBOOK_ID).alias(WORKBOOK_ID),
                    count("*").alias("ediciones"),
                )
            )
            self.output.report(
                self.name,
                batch=batch_id,
                new_readings=inserted_count,
                rows_updated=self.rates.replace(updates_df),
            )

    def current(self) -> DataFrame:
        return self.rates.read()
