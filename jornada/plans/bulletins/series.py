"""Build monthly rate series from bulletins and log the rejected files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, current_timestamp

from jornada.domain import MONTH, RATES, TERRITORY, UNEMPLOYMENT
from jornada.operators.ranking import keep_first_per_key
from jornada.operators.series import change_over_twelve_rows
from jornada.plans.bulletins.extraction import BULLETIN_KEYS, extract_rates
from jornada.plans.lake.layout import is_pdf
from jornada.session import materialize
from jornada.sources.inputs import read_table
from jornada.sources.outputs import Export, Output


def build_monthly_series(extracted_rates: DataFrame) -> DataFrame:
    """Deduplicate accepted bulletins to one row per territory and month, keeping the first by file name."""
    accepted = extracted_rates.filter(col(UNEMPLOYMENT).isNotNull()).select(
        TERRITORY, MONTH, *RATES, col("nombre").alias("fuente_archivo")
    )
    return keep_first_per_key(
        accepted, [TERRITORY, MONTH], ["fuente_archivo"]
    ).withColumn(
        "variacion_anual_td", change_over_twelve_rows(UNEMPLOYMENT, [TERRITORY])
    )


def get_rejected_bulletins(extracted_rates: DataFrame) -> DataFrame:
    return extracted_rates.filter(col(UNEMPLOYMENT).isNull()).select(
        *BULLETIN_KEYS, "resultado"
    )


def publish_bulletin_series(pages: DataFrame, output: Output) -> Export:
    """Parse the pages once, and write the series as CSV and the rejects as JSON."""
    extracted_rates = materialize(extract_rates(pages))
    rejects = _log_rejects(extracted_rates, output)
    series = output.csv(
        "primary/bulletin_series",
        build_monthly_series(extracted_rates),
        first=F.min(MONTH),
        last=F.max(MONTH),
    )
    output.report(
        "bulletin_series_build",
        accepted=extracted_rates.count() - rejects.count,
        rejected=rejects.count,
        months=series.count,
        period=[series.figures["first"], series.figures["last"]],
        csv=series.path,
    )
    return series


def bulletin_series_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each territory's monthly series of the three rates, logging and skipping invalid bulletins."""
    return publish_bulletin_series(
        read_table(spark, data_dir, "bulletin_pages"), Output(spark, output_dir)
    ).read()


def bulletin_extraction_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each PDF's extraction source (text or table) or rejection reason."""
    output = Output(spark, output_dir)
    pages = read_table(spark, data_dir, "bulletin_pages")
    extracted_rates = materialize(extract_rates(pages))
    rejects = _log_rejects(extracted_rates, output)
    output.report("bulletin_extraction_log", rejected=rejects.count, log=rejects.path)
    page_counts = (
        pages.filter(is_pdf())
        .groupBy(*BULLETIN_KEYS)
        .agg(count_distinct("pagina").cast("int").alias("paginas"))
    )
    return page_counts.join(extracted_rates, list(BULLETIN_KEYS)).select(
        *BULLETIN_KEYS, "paginas", "resultado", MONTH, UNEMPLOYMENT
    )


def _log_rejects(extracted_rates: DataFrame, output: Output) -> Export:
    return output.json(
        "logs/rejected_bulletins",
        get_rejected_bulletins(extracted_rates).withColumn(
            "generado", current_timestamp()
        ),
    )
