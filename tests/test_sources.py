import csv
import io
import json
import os
import random
from datetime import UTC, date
from pathlib import Path
from types import SimpleNamespace
from unittest import mock
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, raise_error, when

from jornada.catalog import JOBS
from jornada.operators.columns import SchemaError
from jornada.plans.acquisition.downloads import build_bulletin_inventory
from jornada.plans.lake.validation import scan_source_files, build_validation_reports
from jornada.session import (
    run_concurrently,
    materialize,
    get_checkpoint_dir,
    work_scope,
)
from jornada.sources import csv_files
from jornada.sources.inputs import read_lake, read_optional, read_table
from jornada.sources.jdbc import Database
from jornada.sources.schemas import INT, STRING, schema
from jornada.sources.tables import AppendOnlyTable, ReplaceableTable
from tests.odd_tables import lake_files
from tests.support import collect_sorted_tuples

ENTRY_SCHEMA = schema(key=INT, value=STRING)
EDGE_CASE_STRINGS = [
    None,
    "",
    " a ",
    "\t",
    "a,b",
    '"',
    '""',
    "a\\",
    '\\"',
    "a\r\nb",
    "a\rb",
    "a\nb",
    "#",
    "\ufeffñ",
]


@pytest.fixture
def entries(spark):
    return lambda *rows: spark.createDataFrame(list(rows), ENTRY_SCHEMA)


def inject_failure(df):
    return df.withColumn(
        "value", when(col("key") == 2, raise_error("disk full")).otherwise(col("value"))
    )


def test_append_new_skips_existing_keys_including_null(spark, tmp_path, entries):
    table = AppendOnlyTable(spark, str(tmp_path / "t"), ENTRY_SCHEMA, ["key"])
    assert collect_sorted_tuples(table.read()) == []
    assert table.append_new(entries((1, "a"), (None, "b"))) == 2
    assert table.append_new(entries((1, "x"), (None, "x"), (2, "c"))) == 1
    assert table.append_new(entries((2, "x"))) == 0
    assert table.compact() == 3
    assert collect_sorted_tuples(table.read()) == [(None, "b"), (1, "a"), (2, "c")]


def test_replace_is_atomic(spark, tmp_path, entries):
    table = ReplaceableTable(spark, str(tmp_path / "t"), ENTRY_SCHEMA, ["key"])
    table.replace(entries((1, "a"), (1, "b"), (2, "c"), (3, "d")))
    with pytest.raises((Py4JJavaError, PySparkException)):
        table.replace(inject_failure(entries((1, "x"), (2, "y"))))
    assert collect_sorted_tuples(table.read()) == [
        (1, "a"),
        (1, "b"),
        (2, "c"),
        (3, "d"),
    ]
    table.replace(entries((1, "x"), (2, "y")))
    assert collect_sorted_tuples(table.read()) == [(1, "x"), (2, "y"), (3, "d")]


def test_uncommitted_files_are_ignored(spark, tmp_path, entries):
    table = AppendOnlyTable(spark, str(tmp_path / "t"), ENTRY_SCHEMA, ["key"])
    entries((1, "lost")).write.parquet(f"{table.path}/version=1")
    assert table.append_new(entries((1, "a"))) == 1
    assert collect_sorted_tuples(table.read()) == [(1, "a")]


def test_partitioning_mismatch_raises_schema_error(spark, tmp_path, entries):
    AppendOnlyTable(spark, str(tmp_path), ENTRY_SCHEMA, ["key"]).append_new(
        entries((1, "a"))
    )
    repartitioned = AppendOnlyTable(
        spark, str(tmp_path), ENTRY_SCHEMA, ["key"], ["parity"], {"parity": "key % 2"}
    )
    with pytest.raises(SchemaError, match="load it anew"):
        repartitioned.append_new(entries((1, "a")))


def test_table_is_compacted_only_on_request(spark, tmp_path, entries):
    table = ReplaceableTable(spark, str(tmp_path / "t"), ENTRY_SCHEMA, ["key"])
    for row in [(1, "a"), (2, "b"), (1, "c")] * 6:
        table.replace(entries(row))
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 18
    assert table.compact() == 2
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    assert collect_sorted_tuples(table.read()) == [(1, "c"), (2, "b")]


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_export_round_trips_and_overwrites_previous_export(
    output, entries, file_format
):
    write = getattr(output, file_format)
    write("name", entries((0, "earlier")))
    export = write(
        "name", entries(*enumerate(EDGE_CASE_STRINGS)), filled=count("value")
    )
    assert collect_sorted_tuples(export.read()) == list(enumerate(EDGE_CASE_STRINGS))
    assert (export.count, export.figures) == (
        len(EDGE_CASE_STRINGS),
        {"filled": len(EDGE_CASE_STRINGS) - 1},
    )
    assert output.latest("name") == export.path == f"{output.root}/name"


def test_direct_read_of_export_returns_only_latest_run(spark, output, entries):
    for value in ("first", "second"):
        output.csv("some/name", entries((1, value)))
    assert collect_sorted_tuples(
        spark.read.csv(f"{output.root}/some/name", header=True)
    ) == [("1", "second")]


def test_csv_special_characters_round_trip_in_spark_and_python(spark, output):
    rng = random.Random(8)
    # Fuzz the CSV writer with random control characters and punctuation.
    texts = [
        "".join(rng.choices('",\\\n\r\t #\0\ufeffñ', k=rng.randint(1, 4)))
        for _ in range(4000)
    ]
    rows = sorted(zip(texts[::2], texts[1::2]))
    export = output.csv(
        "name", spark.createDataFrame(rows, "first string, last string")
    )
    assert collect_sorted_tuples(export.read()) == rows
    files = (
        io.StringIO(file.read_bytes().decode(), newline="")
        for file in Path(export.path).glob("*.csv")
    )
    assert (
        sorted(
            tuple(record.values()) for file in files for record in csv.DictReader(file)
        )
        == rows
    )


def test_failed_export_preserves_previous_export(output, entries):
    previous_export = output.csv("name", entries((1, "a")))
    with pytest.raises((Py4JJavaError, PySparkException)):
        output.csv("name", inject_failure(entries((1, "x"), (2, "y"))))
    assert output.latest("name") == previous_export.path
    assert collect_sorted_tuples(previous_export.read()) == [(1, "a")]


def test_run_reports_are_logged_and_persisted(output, reports):
    output.report("some_job", rows=3, first=date(2024, 1, 1))
    (report_path,) = Path(output.root, "_runs").glob("*.json")
    assert (
        json.loads(report_path.read_text()).items()
        >= {"job": "some_job", "rows": 3, "first": "2024-01-01"}.items()
    )
    assert reports("some_job") == [{"rows": 3, "first": date(2024, 1, 1)}]


def test_csv_scan_matches_python_csv_reader(spark):
    rng = random.Random(6)
    # Generate random punctuation to exercise every CSV parser state.
    texts = [
        "".join(rng.choices(['"', '"', ",", "\n", "\r\n", "ñ", " ", "a"], k=14))
        for _ in range(2000)
    ]
    texts.append('h\n"' + 'long "" text\n' * 50_000 + '"')
    csv.field_size_limit(10**6)
    parsed = [
        [record for record in csv.reader(io.StringIO(text, newline="")) if record]
        for text in texts
    ]
    expected = [
        (file_id, line, fields)
        for file_id, rows in enumerate(parsed)
        for line, fields in enumerate(rows)
        if line
    ]
    files_df = spark.createDataFrame(
        list(enumerate(map(str.encode, texts))), "id int, contenido binary"
    )
    assert collect_sorted_tuples(csv_files.scan(files_df, ["id"]).records) == expected


def test_single_publisher_csv_gets_default_territory_and_row_ids(spark, tmp_path):
    text = "\ufeffFecha,tasa_desocupacion,mes,otra\n2024-02-01,9.5,2.0,x\n2024-01-01,n/d,1,x\n"
    (tmp_path / "monthly_rates.csv").write_text(text, encoding="utf-8")
    df = read_table(spark, str(tmp_path), "monthly_rates")
    assert collect_sorted_tuples(
        df,
        "fila_id",
        "territorio_id",
        "fecha",
        "mes",
        "tasa_desocupacion",
        "tasa_ocupacion",
    ) == [
        (0, 1, date(2024, 2, 1), 2, 9.5, None),
        (1, 1, date(2024, 1, 1), 1, None, None),
    ]


def test_read_table_rejects_mismatched_csv_headers(spark, tmp_path):
    folder = tmp_path / "external_rates.csv"
    folder.mkdir()
    (folder / "a.csv").write_text("anio,tasa\n2020,9\n")
    (folder / "b.csv").write_text("tasa,anio\n9,2021\n")
    with pytest.raises((Py4JJavaError, PySparkException), match="header"):
        read_table(spark, str(tmp_path), "external_rates").collect()


def test_missing_input_error_includes_table_name(spark, tmp_path):
    assert read_optional(spark, str(tmp_path), "cities") is None
    with pytest.raises(FileNotFoundError, match="cities"):
        read_table(spark, str(tmp_path), "cities")


@pytest.fixture
def tree(odd_dir, tmp_path) -> Path:
    """Write the edge-case lake files to disk and return the data directory."""
    folder = tmp_path / "datos de año 100%"
    for file in lake_files():
        path = (
            folder
            / "lake_files"
            / str(file["territorio_id"])
            / file["carpeta"]
            / file["nombre"]
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["contenido"])
        os.utime(path, (0, file["modificado"].replace(tzinfo=UTC).timestamp()))
    (folder / "departments.parquet").symlink_to(f"{odd_dir}/departments.parquet")
    return folder


@pytest.mark.parametrize(
    "job",
    [
        "lake_file_inventory",
        "lake_csv_profile",
        "lake_validation_report",
        "survey_csv_files_load",
        "bulletin_backlog",
    ],
)
def test_directory_and_table_inputs_give_same_result(spark, odd_dir, tree, job):
    tree_df, table_df = (
        JOBS[job](spark, str(source)).drop("archivo_id") for source in (tree, odd_dir)
    )
    assert collect_sorted_tuples(tree_df) == collect_sorted_tuples(table_df)


def test_inventory_and_validation_do_not_reopen_files_after_scan(spark, tree, tmp_path):
    files_df = read_lake(spark, str(tree))
    scan = scan_source_files(files_df)
    tree.rename(tmp_path / "out of reach")
    assert files_df.count() == len(lake_files())
    assert build_bulletin_inventory(files_df).filter("presente").count() > 0
    assert build_validation_reports(files_df, scan).collect()


def test_large_csv_is_streamed_and_validated_as_a_whole(spark, tmp_path):
    folder = tmp_path / "lake_files" / "1" / "geih" / "2024" / "deep" / "deeper"
    folder.mkdir(parents=True)
    content = b"mes,otra\n" + (b"1," + b"x" * 200 + b"\n") * 60_000
    (folder / "sound.csv").write_bytes(content)
    (folder / "late fault.csv").write_bytes(content + b"\xff")
    scan = csv_files.scan(
        read_lake(spark, str(tmp_path)), ["archivo_id", "nombre"], names=["mes"]
    )
    assert collect_sorted_tuples(scan.files, "nombre", "motivo") == [
        ("late fault.csv", "no es UTF-8"),
        ("sound.csv", None),
    ]
    counts_df = (
        scan.readable_records()
        .groupBy("nombre", "campos")
        .agg(count_distinct("linea"), F.max("linea"))
    )
    assert collect_sorted_tuples(counts_df) == [("sound.csv", ["1"], 60_000, 60_000)]


def test_materialized_tables_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with work_scope(spark):
        scoped_dfs = [
            materialize(spark.range(3)),
            *run_concurrently(spark, lambda: materialize(spark.range(3))),
        ]
        files = [
            Path(urlparse(file).path) for df in scoped_dfs for file in df.inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert outer_df.count() == 3


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/a/"}
            )
        )
        == "hdfs:/a"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_jdbc_append_writes_only_new_rows(entries):
    # The URL is a placeholder; Spark's JDBC reader and writer are mocked, so no connection is made.
    database = Database(
        "jdbc:postgresql://example.org/labour", {"user": "someone"}, connections=3
    )
    with (
        mock.patch.object(
            DataFrameReader, "jdbc", return_value=entries((1, "a"))
        ) as mock_read,
        mock.patch.object(DataFrameWriter, "jdbc") as mock_write,
    ):
        assert (
            database.append_new(
                entries((1, "a"), (2, "b")), "facts", ["key"], "key", (0, 9)
            )
            == 1
        )
    mock_read.assert_called_once_with(
        database.url, "facts", "key", 0, 9, 3, properties={"user": "someone"}
    )
    mock_write.assert_called_once_with(
        database.url, "facts", "append", {"user": "someone", "numPartitions": "3"}
    )
