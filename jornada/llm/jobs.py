"""Jobs that run each operator on the tables in a data directory and return a summary for validating its output.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text).
"""

import hashlib
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from jornada.llm.chat import events_from_turns, format_conversations
from jornada.llm.chat_template import ChatTemplate
from jornada.llm.decontamination import flag_contaminated
from jornada.llm.html_extraction import extract_main_text, train_extractor
from jornada.llm.html_layouts import generate_synthetic_pages
from jornada.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from jornada.llm.packing import assemble_sequences, pack_sequences
from jornada.llm.quality import evaluate_documents
from jornada.llm.randomness import generate_synthetic_samples, train_randomness_model
from jornada.llm.secret_scan import PATTERNS, scan_secrets
from jornada.llm.token_shards import read_token_shards, write_token_shards
from jornada.llm.tokenization import (
    DocumentEncoder,
    to_uint32_ids,
    tokenize,
    tokenizer_file,
)
from jornada.llm.toxicity import score_toxicity
from jornada.llm.warc import (
    build_page_records,
    read_chunks,
    resolve_records,
    write_archives,
)
from jornada.operators.batches import map_partition_rows
from jornada.session import new_work_folder

VOCABULARY_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
PACKING_EOS_ID = 2
SHARD_EOS_ID = 1
TOXICITY_THRESHOLD = 0.7


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and the CRC-32 of its token ids."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents")).drop("ids")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packed sequences, padded and ready for training."""
    return assemble_sequences(
        pack_documents(read_corpus_table(spark, data_dir, "documents")), SEQUENCE_TOKENS
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents, adding ``ids_crc32``: the CRC-32 of each piece's ids as little-endian uint32."""

    def add_checksums(pieces: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, start, length, ids, *placement in pieces:
            yield doc_id, start, length, zlib.crc32(
                to_uint32_ids(ids, length)
            ), *placement, ids

    encoder = DocumentEncoder(
        docs.sparkSession, tokenizer_file(VOCABULARY_FILE), PACKING_EOS_ID
    )
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return map_partition_rows(
        pack_sequences(tokenize(docs, encoder), SEQUENCE_TOKENS),
        add_checksums,
        f"{schema}, ids binary",
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation formatted with the default chat template, along with its loss spans."""
    return format_conversations(
        events_from_turns(read_corpus_table(spark, data_dir, "conversations"))
    )


def transcript_digests(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """Parse the output of ``format_conversations`` and hash each conversation's turns and loss text.

    SHA-256 must be computed sequentially, so a conversation's rows are streamed in order through a single task.
    """

    def compute_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, pieces in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = 0
            loss_chars = 0
            formatted_chars = 0
            for _, text, spans in pieces:
                for role, content in template.parse(text):
                    turns_hash.update(f"{role}\n{content}\n".encode())
                    n_turns += 1
                loss_text = "".join(
                    template.unescape(text[span["start"] : span["end"]])
                    for span in spans
                )
                loss_hash.update(loss_text.encode())
                loss_chars = loss_chars + len(loss_text)
                formatted_chars = formatted_chars + len(text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    sorted_rows = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", "piece"
    )
    schema = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
        formatted_chars long"""
    return map_partition_rows(
        sorted_rows.select("conv_id", "formatted", "loss_spans"),
        compute_digests,
        schema,
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using a model trained on the built-in synthetic layouts."""
    texts = extract_main_text(
        read_corpus_table(spark, data_dir, "pages"),
        train_extractor(generate_synthetic_pages(spark)),
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, host verdict and ``kept`` flag."""
    evaluated = evaluate_documents(read_corpus_table(spark, data_dir, "documents"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "soft_failed",
        "host",
        "host_rate",
        "host_verdict",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, then read back and summarize the records."""
    records, chunks = build_page_records(read_corpus_table(spark, data_dir, "pages"))
    return resolve_records(
        read_chunks(
            write_archives(records, chunks, output_dir or new_work_folder(spark))
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a third of the documents for evaluation."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scores = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    flagged = scores.withColumns({"held_out": held_out, "predicted": predicted})
    return flagged.select(
        "doc_id", "held_out", "score", "predicted", "terms", "evidence"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token shards, read them back, and return each document's position and the CRC-32 of its token ids."""
    shard_dir = output_dir or new_work_folder(spark)
    encoder = DocumentEncoder(spark, tokenizer_file(VOCABULARY_FILE), SHARD_EOS_ID)
    write_token_shards(
        read_corpus_table(spark, data_dir, "documents"), shard_dir, encoder
    )
    return read_token_shards(spark, shard_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    return group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=4),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report which item matched."""
    return flag_contaminated(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the pattern matches.

    A pattern's span covers the full match, so for an assignment it runs from the name to the end of the value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
        )

    docs = read_corpus_table(spark, data_dir, "documents")
    return scan_secrets(
        docs,
        train_randomness_model(generate_synthetic_samples(docs)),
        whole_matches=True,
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )
