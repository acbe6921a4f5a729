"""Incremental monthly updates of Holt-Winters models, without refitting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from jornada.domain import LINE_ID, MONTH, RATE_RANGES, TERRITORY, UNEMPLOYMENT
from jornada.models import holt_winters
from jornada.sources.outputs import Output
from jornada.sources.schemas import DATE, DOUBLE_ARRAY, LONG, schema
from jornada.sources.tables import ReplaceableTable
from jornada.streaming.base import TERRITORY_PARTITIONING, StreamJob

# ``pendientes`` buffers a territory's values until there are enough to initialise its model, and ``lote`` is the
# ID of the last batch applied to it.
MODEL_SCHEMA = schema(
    territorio_id=LONG,
    n=LONG,
    omitidos=LONG,
    ultima_fecha=DATE,
    estado=holt_winters.STATE,
    pendientes=DOUBLE_ARRAY,
    lote=LONG,
)


class HoltWintersUpdate(StreamJob):
    """Update each territory's model and one-month-ahead forecast with new monthly observations.

    Files must arrive in line ID order. A record is accepted if its rate is in range and its month is later
    than the last one accepted. Model state is stored in a table because a per-key stateful function
    would receive all of a territory's records in one task, whereas here they are pre-aggregated to one
    row per month.
    """

    name = "holt_winters_update_stream"
    source = "monthly_rates"

    def __init__(
        self, output: Output, alpha: float = 0.3, beta: float = 0.05, gamma: float = 0.2
    ):
        super().__init__(output)
        self.smoothing = (alpha, beta, gamma)
        self.models = ReplaceableTable(
            self.spark,
            self.path("models"),
            MODEL_SCHEMA,
            [TERRITORY],
            *TERRITORY_PARTITIONING,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(TERRITORY, MONTH, LINE_ID, UNEMPLOYMENT)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        last_month = col("ultima_fecha")
        values = col("values")
        state = col("estado")
        accepted_count = size("fresh")
        initial_state = when(
            size(values) >= holt_winters.MIN_LENGTH, holt_winters.two_year_start(values)
        )
        pruning_filter, _ = self.models.reach(batch_df)
        updates_df = (
            _collect_candidate_months(batch_df)
            .join(self.models.read(pruning_filter), TERRITORY, "left")
            .filter(col("lote").isNull() | (col("lote") < batch_id))
            .withColumn(
                "fresh",
                F.filter(
                    "candidates",
                    lambda candidate: last_month.isNull()
                    | (candidate[MONTH] > last_month),
                ),
            )
            .withColumn(
                "values", concat(coalesce("pendientes", array()), "fresh.value")
            )
            .withColumn("estado", coalesce(state, initial_state))
            .select(
                TERRITORY,
                (zeroifnull("n") + accepted_count).alias("n"),
                (zeroifnull("omitidos") + col("lines") - accepted_count).alias(
                    "omitidos"
                ),
                coalesce(array_max(f"fresh.{MONTH}"), last_month).alias("ultima_fecha"),
                when(
                    state.isNotNull(),
                    holt_winters.advance(state, values, *self.smoothing),
                ).alias("estado"),
                when(state.isNull(), values).alias("pendientes"),
                lit(batch_id).alias("lote"),
            )
        )
        self.output.report(
            self.name, batch=batch_id, territories=self.models.replace(updates_df)
        )

    def current(self) -> DataFrame:
        initialised_df = self.models.read().filter(col("estado").isNotNull())
        next_month_forecast = holt_winters.forecast(col("estado"), 1)[0].alias(
            "td_siguiente"
        )
        return initialised_df.select(
            TERRITORY,
            "n",
            "omitidos",
            "ultima_fecha",
            "estado.nivel",
            next_month_forecast,
        )


def _collect_candidate_months(rates_df: DataFrame) -> DataFrame:
    """Per territory, count records and collect the sorted months whose first valid record precedes those of all later months."""
    valid_line_id = when(
        col(UNEMPLOYMENT).between(*RATE_RANGES[UNEMPLOYMENT]), col(LINE_ID)
    )
    month_desc_window = Window.partitionBy(TERRITORY).orderBy(desc(MONTH))
    return (
        rates_df.groupBy(TERRITORY, MONTH)
        .agg(
            count("*").alias("lines"),
            F.min(valid_line_id).alias(LINE_ID),
            min_by(UNEMPLOYMENT, valid_line_id).alias("value"),
        )
        .withColumn(
            "candidate",
            when(
                col(LINE_ID) == F.min(LINE_ID).over(month_desc_window),
                struct(MONTH, "value"),
            ),
        )
        .groupBy(TERRITORY)
        .agg(
            F.sum("lines").alias("lines"),
            sort_array(collect_list("candidate")).alias("candidates"),
        )
    )
