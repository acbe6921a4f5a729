"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate, redact and pack.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages except the last
preserve their input columns. See each operator's docstring for how it handles nulls, duplicate rows and empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from jornada.llm.decontamination import drop_contaminated
from jornada.llm.jobs import pack_documents, read_corpus_table
from jornada.llm.near_duplicates import drop_near_duplicates
from jornada.llm.quality import filter_by_quality
from jornada.llm.randomness import generate_synthetic_samples, train_randomness_model
from jornada.llm.secret_scan import redact_secrets
from jornada.session import materialize, new_work_folder, work_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the document-level or host-level quality checks, including null and empty texts."""
    return filter_by_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group. Rows with no id or no words are retained."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are retained."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` for the modified texts. No rows are dropped."""
    return redact_secrets(
        docs,
        train_randomness_model(generate_synthetic_samples(docs)),
        length_column="n_chars",
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's chunks with their token ids and sequence positions. Null text yields only the end token."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in the shared work directory.

    Intermediate outputs are cleaned up once the final output has been written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    result_dir = new_work_folder(spark)
    with work_scope(spark):
        stage_dirs = [
            *(f"{new_work_folder(spark)}-{name}" for name, _ in STAGES[:-1]),
            result_dir,
        ]
        for (_, stage), stage_dir in zip(STAGES, stage_dirs):
            with work_scope(spark):
                docs = materialize(stage(spark, docs, sf_dir), stage_dir)
    return docs
