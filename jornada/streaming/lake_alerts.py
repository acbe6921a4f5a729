"""File counts and sizes per data lake folder, with alerts for suspiciously small bulletins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lit, sort_array, when

from jornada.domain import TERRITORY
from jornada.plans.lake import layout
from jornada.plans.lake.inventory import FILE_COLUMNS
from jornada.plans.lake.validation import OK, WARNING
from jornada.sources.inputs import with_size
from jornada.sources.outputs import Output
from jornada.sources.schemas import LONG, STRING, schema
from jornada.sources.tables import AppendOnlyTable
from jornada.streaming.base import StreamJob, cached

ALERT_SCHEMA = schema(
    archivo_id=LONG,
    territorio_id=LONG,
    carpeta=STRING,
    nombre=STRING,
    bytes=LONG,
    lote=LONG,
)
FOLDER_TOTALS_SCHEMA = schema(
    territorio_id=LONG, carpeta=STRING, archivos=LONG, bytes=LONG, lote=LONG
)
_FOLDER_KEY = [TERRITORY, "carpeta"]


class LakeAlerts(StreamJob):
    """Aggregate incoming file counts and sizes per folder, and write one alert per undersized PDF.

    Totals and alerts are partitioned by batch ID (``lote``), so a batch's cost is independent of
    earlier batches and replays are idempotent.
    """

    name = "lake_alerts_stream"
    source = "lake_files"

    def __init__(self, output: Output):
        super().__init__(output)
        self.alerts = AppendOnlyTable(
            self.spark, self.path("alerts"), ALERT_SCHEMA, ["archivo_id"], ["lote"]
        )
        self.arrivals = AppendOnlyTable(
            self.spark,
            self.path("arrivals"),
            FOLDER_TOTALS_SCHEMA,
            [*_FOLDER_KEY, "lote"],
            ["lote"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_size(stream_df).select(
            *FILE_COLUMNS, "bytes", layout.is_small_bulletin().alias("small")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_filter = col("lote") == batch_id
        agg_exprs = [count("*").alias("archivos"), F.sum("bytes").alias("bytes")]
        with cached(batch_df.withColumn("lote", lit(batch_id))) as files_df:
            alert_count = self.alerts.append_new(
                files_df.filter("small"), among=batch_filter
            )
            folder_count = self.arrivals.append_new(
                files_df.groupBy(*self.arrivals.key).agg(*agg_exprs), among=batch_filter
            )
        self.output.report(
            self.name, batch=batch_id, folders=folder_count, alerts=alert_count
        )

    def current(self) -> DataFrame:
        combined_df = self.arrivals.read().unionByName(
            self.alerts.read().drop("bytes"), allowMissingColumns=True
        )
        return combined_df.groupBy(*_FOLDER_KEY).agg(
            F.sum("archivos").alias("archivos"),
            F.sum("bytes").alias("bytes"),
            sort_array(collect_list("nombre")).alias("pequenos"),
            when(count("nombre") > 0, WARNING).otherwise(OK).alias("estado"),
        )
