"""Streaming ingestion of survey records, with monthly totals by department."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.types import StructType

from jornada.domain import MONTH, SURVEY_YEARS
from jornada.plans.microdata import people
from jornada.plans.microdata.profiles import SURVEY_FILE
from jornada.sources.inputs import read_table
from jornada.sources.outputs import Output
from jornada.sources.schemas import (
    DATE,
    DOUBLE,
    INPUT_SCHEMAS,
    INT,
    LONG,
    STRING,
    schema,
)
from jornada.sources.tables import AppendOnlyTable
from jornada.streaming.base import StreamJob

_RESPONSE_FIELDS = [
    field
    for field in INPUT_SCHEMAS["survey_persons"]
    if field.name not in ("mes", "dpto", "recibido", *SURVEY_FILE)
]
PERSON_SCHEMA = StructType(
    [*_RESPONSE_FIELDS, *schema(id_departamento=LONG, fecha=DATE, lote=LONG)]
)
REJECT_SCHEMA = schema(
    persona_id=LONG, carpeta=STRING, archivo=STRING, mes=INT, motivo=STRING, lote=LONG
)
_TOTALS_KEY = (MONTH, "id_departamento")
_MEASURES = {
    "personas": LONG,
    "ocupados": LONG,
    "desocupados": LONG,
    "ingreso_total": DOUBLE,
}
TOTALS_SCHEMA = schema(fecha=DATE, id_departamento=LONG, **_MEASURES, lote=LONG)


class SurveyLoad(StreamJob):
    """Ingest each person exactly once, despite late or duplicate records, and update the monthly totals.

    A watermark would drop late records, and without one Spark's deduplication state would grow
    unbounded. Batches are deduplicated against the target table instead: duplicates have the same month, so
    only the affected monthly partitions are read. Each batch then writes totals for the records
    it inserted under its batch ID (``lote``), which prevents double counting.
    """

    name = "survey_load_stream"
    source = "survey_persons"

    def __init__(
        self,
        output: Output,
        departments: DataFrame,
        years: Sequence[int] = SURVEY_YEARS,
    ):
        super().__init__(output)
        self.departments, self.years = departments, years
        self.persons = AppendOnlyTable(
            self.spark,
            self.path("persons"),
            PERSON_SCHEMA,
            ["persona_id"],
            ["lote", MONTH],
        )
        self.rejects = AppendOnlyTable(
            self.spark,
            self.path("rejects"),
            REJECT_SCHEMA,
            ["persona_id", "lote"],
            ["lote"],
        )
        self.totals = AppendOnlyTable(
            self.spark,
            self.path("totals"),
            TOTALS_SCHEMA,
            [*_TOTALS_KEY, "lote"],
            ["lote"],
        )

    @classmethod
    def with_data(cls, output: Output, data_dir: str, **options) -> Self:
        return cls(output, read_table(output.spark, data_dir, "departments"), **options)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        month = when(people.in_year_folder(self.years), people.survey_month())
        return people.with_department(stream_df, self.departments).withColumn(
            MONTH, month
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        records_df = batch_df.withColumn("lote", lit(batch_id))
        batch_filter = col("lote") == batch_id
        reject_reason = when(
            people.in_year_folder(self.years), "mes inválido"
        ).otherwise("carpeta ajena")
        rejected_count = self.rejects.append_new(
            records_df.filter(col(MONTH).isNull()).withColumn("motivo", reject_reason),
            batch_filter,
        )

        valid_df = records_df.filter(col(MONTH).isNotNull()).select(
            *PERSON_SCHEMA.names
        )
        pruning_filter, _ = self.persons.reach(valid_df.drop("lote"))
        inserted_count = self.persons.append_new(
            valid_df.dropDuplicates(["persona_id"]), pruning_filter
        )
        self.totals.append_new(
            _compute_batch_totals(self.persons.read(batch_filter)), batch_filter
        )
        self.output.report(
            self.name, batch=batch_id, accepted=inserted_count, rejected=rejected_count
        )

    def current(self) -> DataFrame:
        return (
            self.totals.read()
            .groupBy(*_TOTALS_KEY)
            .agg(*(F.sum(name).alias(name) for name in _MEASURES))
        )


def _compute_batch_totals(persons_df: DataFrame) -> DataFrame:
    return persons_df.groupBy(*_TOTALS_KEY, "lote").agg(
        count("*").alias("personas"),
        count_if(col("condicion") == people.EMPLOYED).alias("ocupados"),
        count_if(col("condicion") == people.UNEMPLOYED).alias("desocupados"),
        F.sum(when(people.is_positive("inglabo"), col("inglabo")).otherwise(0.0)).alias(
            "ingreso_total"
        ),
    )
