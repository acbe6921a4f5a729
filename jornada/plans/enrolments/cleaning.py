"""Clean and deduplicate raw enrolment records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from jornada.domain import ENROLMENT_COUNTS, LINE_ID, OCCUPATION, TERRITORY
from jornada.functions.numbers import parse_nearest_whole, parse_whole_part
from jornada.functions.text import strip, title_case
from jornada.operators.columns import stack
from jornada.operators.ranking import keep_first_per_key
from jornada.sources.inputs import read_table
from jornada.sources.outputs import Export, Output


def unpivot_by_year(raw_enrolments: DataFrame) -> DataFrame:
    """Unpivot to one row per record and year (``anio``), with the count in ``inscritos`` (null if unparseable)."""
    counts = {
        year: {"inscritos": parse_nearest_whole(column)}
        for year, column in ENROLMENT_COUNTS.items()
    }
    return stack(
        raw_enrolments,
        [LINE_ID, TERRITORY, col(OCCUPATION).alias("ocupacion"), "nivel"],
        "anio",
        counts,
    )


def clean_enrolments(raw_enrolments: DataFrame) -> DataFrame:
    """Keep the first record per territory and normalised occupation, with integer counts (0 if unparseable)."""
    normalised = raw_enrolments.filter(col(OCCUPATION).isNotNull()).select(
        TERRITORY,
        title_case(strip(OCCUPATION)).alias("ocupacion"),
        LINE_ID,
        "nivel",
        *ENROLMENT_COUNTS.values(),
    )
    return keep_first_per_key(
        normalised, [TERRITORY, "ocupacion"], [LINE_ID], count_as="lineas"
    ).select(
        TERRITORY,
        "ocupacion",
        "nivel",
        *(
            zeroifnull(parse_whole_part(column)).alias(f"inscritos_{year}")
            for year, column in ENROLMENT_COUNTS.items()
        ),
        LINE_ID,
        (col("lineas") - 1).alias("duplicados"),
    )


def publish_clean_enrolments(enrolments: DataFrame, output: Output) -> Export:
    duplicate_count = zeroifnull(F.sum("duplicados"))
    export = output.csv(
        "intermediate/clean_enrolments", enrolments, removed=duplicate_count
    )
    output.report(
        "enrolment_clean",
        rows=export.count,
        duplicates_removed=export.figures["removed"],
        csv=export.path,
    )
    return export


def enrolment_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trim and title-case occupations, parse counts as integers, deduplicate and write the result as CSV."""
    enrolments = clean_enrolments(read_table(spark, data_dir, "enrolments"))
    return publish_clean_enrolments(enrolments, Output(spark, output_dir)).read()
