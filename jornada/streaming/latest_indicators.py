"""Streaming aggregation of the latest value of each rate per territory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when

from jornada.domain import LINE_ID, MONTH, TERRITORY
from jornada.plans.series.monthly import unpivot_rates, nullify_out_of_range_rates
from jornada.sources.outputs import Output
from jornada.sources.schemas import DATE, DOUBLE, LONG, STRING, schema
from jornada.sources.tables import ReplaceableTable
from jornada.streaming.base import StreamJob

INDICATOR_SCHEMA = schema(
    territorio_id=LONG,
    indicador=STRING,
    fecha=DATE,
    valor=DOUBLE,
    validos=LONG,
    rechazados=LONG,
)


class LatestIndicators(StreamJob):
    """Track the first valid value in each rate's latest month, with counts of valid and rejected values.

    State is bounded to one row per territory and rate, so no watermark is needed and late records are never dropped.
    """

    name = "latest_indicators_stream"
    source = "monthly_rates"
    output_mode = "update"

    def __init__(self, output: Output):
        super().__init__(output)
        self.indicators = ReplaceableTable(
            self.spark,
            self.path("indicators"),
            INDICATOR_SCHEMA,
            [TERRITORY, "indicador"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_valid = col("valor").isNotNull()
        latest = F.max(when(is_valid, struct(MONTH, -col(LINE_ID), "valor")))
        return (
            unpivot_rates(nullify_out_of_range_rates(stream_df), LINE_ID)
            .groupBy(*self.indicators.key)
            .agg(
                latest[MONTH].alias(MONTH),
                latest["valor"].alias("valor"),
                count_if(is_valid).alias("validos"),
                count_if(~is_valid).alias("rechazados"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.output.report(
            self.name, batch=batch_id, rows_updated=self.indicators.replace(batch_df)
        )

    def current(self) -> DataFrame:
        return self.indicators.read()
