"""Incremental refresh of time series and forecasts from incoming bulletins."""

from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    get,
    lit,
    posexplode,
    size,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from jornada.domain import FORECAST_HORIZON, MONTH, TERRITORY, UNEMPLOYMENT
from jornada.functions.numbers import clip
from jornada.functions.periods import months_after
from jornada.models import holt_winters
from jornada.operators.joins import null_safe_join
from jornada.operators.ranking import keep_first_per_key
from jornada.operators.series import collect_series
from jornada.plans.bulletins.extraction import (
    BULLETIN_KEYS,
    parse_bulletin_month,
    extract_rates,
)
from jornada.plans.bulletins.series import get_rejected_bulletins
from jornada.plans.series.monthly import build_unemployment_series
from jornada.session import materialize
from jornada.sources.inputs import read_optional
from jornada.sources.outputs import Output
from jornada.sources.schemas import (
    DATE,
    DOUBLE,
    DOUBLE_ARRAY,
    INPUT_SCHEMAS,
    LONG,
    RATE_COLUMNS,
    STRING,
    schema,
)
from jornada.sources.tables import AppendOnlyTable, ReplaceableTable
from jornada.streaming.base import TERRITORY_PARTITIONING, StreamJob

HISTORY_SCHEMA = schema(territorio_id=LONG, fecha=DATE, tasa_desocupacion=DOUBLE)
PAGE_SCHEMA = StructType([*INPUT_SCHEMAS["bulletin_pages"], *schema(fecha=DATE)])
PARSE_RESULT_SCHEMA = schema(
    territorio_id=LONG, nombre=STRING, resultado=STRING, fecha=DATE, **RATE_COLUMNS
)
# A territory's series and forecast are stored in one row, so that they are updated atomically.
SERIES_SCHEMA = schema(
    territorio_id=LONG,
    fechas=ArrayType(DATE),
    valores=ArrayType(schema(tipo=STRING, tasa_desocupacion=DOUBLE)),
    prediccion=DOUBLE_ARRAY,
)


class MonthlyRefresh(StreamJob):
    """Parse incoming bulletins, add months missing from the history, and recompute forecasts for changed territories.

    A bulletin's pages may span batches, and a late page can complete or change its result. Pages are therefore
    retained, and each bulletin in a batch is reparsed from all of its pages. The parse result is stored
    in ``outcomes``, along with any rejection reason. Each batch prunes reads of the pages table by month, and
    reads of the other tables by territory.
    """

    name = "monthly_refresh_stream"
    source = "bulletin_pages"

    def __init__(self, output: Output):
        super().__init__(output)
        self.history = AppendOnlyTable(
            self.spark,
            self.path("history"),
            HISTORY_SCHEMA,
            [TERRITORY, MONTH],
            *TERRITORY_PARTITIONING
        )
        self.pages = AppendOnlyTable(
            self.spark,
            self.path("pages"),
            PAGE_SCHEMA,
            [*BULLETIN_KEYS, "pagina"],
            [MONTH],
        )
        self.outcomes = ReplaceableTable(
            self.spark,
            self.path("outcomes"),
            PARSE_RESULT_SCHEMA,
            BULLETIN_KEYS,
            *TERRITORY_PARTITIONING
        )
        self.series = ReplaceableTable(
            self.spark,
            self.path("series"),
            SERIES_SCHEMA,
            [TERRITORY],
            *TERRITORY_PARTITIONING
        )

    @classmethod
    def with_data(cls, output: Output, data_dir: str, **options) -> Self:
        job = cls(output, **options)
        rates_df = (
            None
            if job.history.has_rows()
            else read_optional(output.spark, data_dir, "monthly_rates")
        )
        if rates_df is not None:
            job.load_history(rates_df)
        return job

    def load_history(self, rates_df: DataFrame) -> int:
        """Load historical rates from the series file; they take precedence over bulletins. Call before streaming."""
        return self.history.append_new(build_unemployment_series(rates_df))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        pages_df = batch_df.withColumn(MONTH, parse_bulletin_month(col("nombre")))
        batch_keys_df = materialize(pages_df.select(*BULLETIN_KEYS, MONTH).distinct())
        pages_filter, _ = self.pages.reach(batch_keys_df)
        new_page_count = self.pages.append_new(
            keep_first_per_key(pages_df, self.pages.key, ["recibido"]), pages_filter
        )
        parsed_count = self.outcomes.replace(
            extract_rates(
                null_safe_join(
                    self.pages.read(pages_filter),
                    batch_keys_df,
                    BULLETIN_KEYS,
                    "left_semi",
                )
            )
        )

        territory_filter, _ = self.series.reach(batch_keys_df)
        merged_df = self._merged_series(
            batch_keys_df.select(TERRITORY).distinct(), territory_filter
        )
        existing_df = self.series.read(territory_filter).hint("shuffle_hash")
        changed_df = merged_df.join(
            existing_df, [TERRITORY, "fechas", "valores"], "left_anti"
        )
        refitted_df = changed_df.withColumn(
            "model", holt_winters.fit(col("valores")[UNEMPLOYMENT])
        )
        updated_count = self.series.replace(
            refitted_df.withColumn(
                "prediccion",
                holt_winters.forecast(col("model.final"), FORECAST_HORIZON),
            )
        )
        self.output.report(
            self.name,
            batch=batch_id,
            new_pages=new_page_count,
            bulletins=parsed_count,
            territories_changed=updated_count,
        )

    def rejects(self) -> DataFrame:
        """Return the bulletins that yield no rates from the pages received so far."""
        return get_rejected_bulletins(self.outcomes.read())

    def current(self) -> DataFrame:
        forecast_months = when(
            col("prediccion").isNotNull(),
            months_after(array_max("fechas"), FORECAST_HORIZON),
        )
        months = posexplode(concat("fechas", coalesce(forecast_months, array()))).alias(
            "index", MONTH
        )
        observed = get("valores", col("index"))
        predicted = get("prediccion", col("index") - size("fechas"))
        return (
            self.series.read()
            .select("*", months)
            .select(
                TERRITORY,
                MONTH,
                coalesce(observed["tipo"], lit("prediccion")).alias("tipo"),
                observed[UNEMPLOYMENT].alias(UNEMPLOYMENT),
                clip(F.round(predicted, 2), 0.0, 100.0).alias("td_predicha"),
            )
        )

    def _merged_series(
        self, territories_df: DataFrame, territory_filter: Column
    ) -> DataFrame:
        # History rows get an empty name, so they sort before bulletins and take precedence in deduplication.
        history_df = self.history.read(territory_filter).withColumns(
            {"nombre": lit(""), "tipo": lit("historico")}
        )
        accepted_df = (
            self.outcomes.read(territory_filter)
            .dropna(subset=[UNEMPLOYMENT])
            .withColumn("tipo", lit("boletin"))
        )
        candidates_df = null_safe_join(
            history_df.unionByName(accepted_df.select(*history_df.columns)),
            territories_df,
            [TERRITORY],
            "left_semi",
        )
        monthly_df = keep_first_per_key(candidates_df, [TERRITORY, MONTH], ["nombre"])
        return collect_series(
            monthly_df.withColumn("point", struct("tipo", UNEMPLOYMENT)),
            [TERRITORY],
            "point",
        )
