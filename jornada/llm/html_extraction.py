"""Extract the main text of web pages using a conditional random field over each page's leaf blocks."""

from collections.abc import Iterator
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from jornada.llm.crf import Chain, ChainModel, fit_chains
from jornada.llm.expressions import string_or_empty
from jornada.llm.html_blocks import extract_leaf_blocks
from jornada.llm.html_features import N_EDGE_KINDS, extract_block_features
from jornada.operators.batches import map_partition_rows


def train_extractor(labelled_pages: DataFrame, max_pages: int = 2_000) -> ChainModel:
    """Fit the model on a deterministic sample: the ``max_pages`` rows with the lowest ``html`` hashes.

    Labelled pages mark main text elements with ``data-label="main"`` and any boilerplate nested in them with
    ``data-label="other"``. Pages without text are skipped. Raises ``ValueError`` if no pages remain.
    """

    def featurize_partition(pages: Iterator[tuple]) -> Iterator[tuple]:
        for (html,) in pages:
            blocks, title = extract_leaf_blocks(html)
            if blocks:
                yield *extract_block_features(blocks, title), [
                    block.element.is_main for block in blocks
                ]

    sample = (
        labelled_pages.select("html")
        .dropna()
        .orderBy(xxhash64("html"))
        .limit(max_pages)
    )
    examples = map_partition_rows(
        sample,
        featurize_partition,
        "features array<array<string>>, edges array<int>, labels array<boolean>",
    )
    chains = [Chain(*row) for row in examples.collect()]
    if not chains:
        raise ValueError("There is no labelled page with any text to train on")
    return fit_chains(chains, N_EDGE_KINDS)


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from the full ``html`` of each row of ``pages``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space. Null or empty
    pages and pages without an article produce empty text. Malformed markup is parsed on a best-effort basis.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input gives an empty result.
    """

    def extract_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for page_id, url, html in rows:
            blocks, title = extract_leaf_blocks(html)
            main_blocks = compress(
                blocks, model.decode(*extract_block_features(blocks, title))
            )
            yield page_id, url, " ".join(block.text for block in main_blocks)

    inputs = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        string_or_empty("html").alias("html"),
    )
    return map_partition_rows(
        inputs, extract_partition, "page_id long, url string, text string"
    )
