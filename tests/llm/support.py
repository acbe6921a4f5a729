"""Helpers for building synthetic test corpora."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import jornada.llm

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally and that could collide with input columns.
CLASHING_NAMES = (
    "_salt row_key kept host n_words words start length node component count score terms secrets ids row key hashes "
    "width part seq_no payload size sha1 record_id toxic item_id unwanted_id wanted_id text_hash redacted"
).split()
PYTHON_PLAN_NODE_PATTERN = "Python|Pandas|Arrow|ExistingRDD"


def words(word_count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(
            rng.choices(["ba", "ko", "li", "mu", "ne", "ra", "so", "ti", "vé"], k=4)
        )
        for _ in range(word_count)
    ]


def prose(word_count: int, seed: int) -> str:
    return " ".join(words(word_count, seed))


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, source]) tuples, with extra columns to test name collisions."""
    records = [
        (doc_id, text, None, (*source, "site")[0], len(text or ""))
        for doc_id, text, *source in rows
    ]
    return with_clashing_columns(create_df(spark, records, DOCUMENT_SCHEMA))


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    names = [column.split()[0] for column in schema.split(", ")]
    columns = [pa.array([row[i] for row in rows]) for i in range(len(names))]
    return spark.createDataFrame(pa.table(columns, names=names), schema)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *(f"'extra' AS {name}" for name in CLASHING_NAMES if name not in df.columns),
    )


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def run_sql_definition(data_dir: str, query_name: str) -> pa.Table:
    """Run the named SQL file from the ``jornada.llm`` package in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for view in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{view}.parquet").create_view(view)
        return connection.sql(
            Path(jornada.llm.__file__).with_name(f"{query_name}.sql").read_text()
        ).to_arrow_table()
