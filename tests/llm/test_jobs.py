"""Test each job on the generated tables and the end-to-end pipeline on synthetic documents with known cases."""

import html
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from jornada.llm import jobs
from jornada.llm.__main__ import main
from jornada.llm.token_shards import read_token_shards
from jornada.llm.tokenization import to_uint32_ids
from tests.llm.support import (
    PYTHON_PLAN_NODE_PATTERN,
    documents,
    get_query_plan,
    prose,
    run_sql_definition,
    create_df,
)
from tests.support import assert_same_table, collect_sorted_tuples


def read_parquet_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        (jobs.host_quality, "text_measures"),
        (jobs.near_duplicate_groups, "shingle_components"),
        (jobs.warc_round_trip, "archived_pages"),
    ],
)
def test_job_matches_sql_definition(spark, data_dir, job, definition):
    expected = run_sql_definition(data_dir, definition)
    assert_same_table(
        job(spark, data_dir).select(*expected.column_names).toArrow(), expected
    )


def test_main_text_extracts_article_from_each_page(spark, data_dir):
    def extract_article_text(page: str) -> str:
        return " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0])
            ).split()
        )

    expected = [
        (page["page_id"], extract_article_text(page["html"]))
        for page in read_parquet_rows(data_dir, "pages")
    ]
    assert collect_sorted_tuples(
        jobs.main_text(spark, data_dir), "page_id", "text"
    ) == sorted(expected)


def test_benchmark_leaks_flags_documents_containing_an_item(spark, data_dir):
    items = [item["text"].lower() for item in read_parquet_rows(data_dir, "benchmark")]
    texts = {
        doc["doc_id"]: doc["text"].lower()
        for doc in read_parquet_rows(data_dir, "documents")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert collect_sorted_tuples(
        jobs.benchmark_leaks(spark, data_dir), "doc_id", "contaminated"
    ) == sorted(expected)


def test_toxicity_scores_predicts_held_out_labels_without_leakage(
    spark, data_dir, tmp_path
):
    scores_df = jobs.toxicity_scores(spark, data_dir)
    labelled_df = scores_df.join(
        jobs.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    outcomes = collect_sorted_tuples(
        labelled_df.filter("held_out"), "toxic", "predicted"
    )
    true_positives = outcomes.count((1, 1))
    errors = outcomes.count((1, 0)) + outcomes.count((0, 1))
    assert 2 * true_positives / (2 * true_positives + errors) > 0.7

    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    labelled_df.selectExpr(
        "doc_id", "if(held_out, 1 - toxic, toxic) AS toxic"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert collect_sorted_tuples(
        jobs.toxicity_scores(spark, str(tmp_path)), "doc_id", "score"
    ) == collect_sorted_tuples(scores_df, "doc_id", "score")


@pytest.mark.parametrize(
    "job", [jobs.host_quality, jobs.benchmark_leaks, jobs.secret_findings]
)
def test_native_job_plans_have_no_python_operators(
    spark, data_dir, capsys, monkeypatch, job
):
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        plans.append(get_query_plan(writer._df, capsys))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    plans.append(get_query_plan(job(spark, data_dir), capsys))
    assert not re.search(
        f"{PYTHON_PLAN_NODE_PATTERN}|Cartesian|NestedLoop", "".join(plans)
    )


def test_pipeline_applies_every_stage(spark, tmp_path, plain_ids):
    original, item = prose(200, 1), prose(25, 2)
    # The password is fake.
    unredacted, redacted = (
        f"{prose(40, 3)} password={value} {prose(5, 4)}"
        for value in ("hunter2hunter2", "[REDACTED]")
    )
    retained_docs = {None: prose(30, 5), 1: original, 5: unredacted, 6: prose(5000, 6)}
    dropped_docs = [
        (1, original),
        (2, f"{original} again"),
        (3, "short"),
        (4, f"{prose(40, 7)} {item}"),
        (7, None, None),
    ]
    documents(spark, [*retained_docs.items(), *dropped_docs]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_df(spark, [(1, item)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    ids_by_doc = {}
    for chunk in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        ids_by_doc.setdefault(chunk.doc_id, []).extend(
            to_uint32_ids(chunk.ids, chunk.length).tolist()
        )
    assert ids_by_doc == {
        doc_id: plain_ids(text, 2)
        for doc_id, text in {**retained_docs, 5: redacted}.items()
    }


def test_pipeline_handles_empty_input(spark, tmp_path, vocabulary):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, [], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_cli_writes_results_and_output_files(spark, tmp_path, plain_ids):
    documents(spark, [(1, "some text")]).write.parquet(f"{tmp_path}/documents.parquet")
    turns_df = create_df(
        spark,
        [(1, 0, "user", "made up")],
        "conv_id long, turn long, role string, text string",
    )
    turns_df.write.parquet(f"{tmp_path}/conversations.parquet")

    def run_and_collect(job: str, column: str) -> list[tuple]:
        main([job, "--data", str(tmp_path), "--output", f"{tmp_path}/{job}"])
        return collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/{job}/result"), column
        )

    assert run_and_collect("formatted_conversations", "formatted") == [
        ("[INST]made up[/INST]",)
    ]
    assert run_and_collect("packed_sequences", "input_ids") == [
        (plain_ids("some text", 2) + [0] * 4093,)
    ]
    assert run_and_collect("token_round_trip", "n_tokens") == [(3,)]
    assert read_token_shards(spark, f"{tmp_path}/token_round_trip/files").count() == 1
