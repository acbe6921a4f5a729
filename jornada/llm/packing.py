"""Pack tokenized documents into fixed-size context windows using a plan computed from their length histogram.

Only the histogram, at most one row per length, is collected to the driver. Each piece's position is then derived
from its rank among pieces of the same length.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    explode,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    struct,
    substring,
    when,
)

from jornada.llm.groups import SALT, with_salt
from jornada.llm.packing_plan import PackingPlan, plan_packing
from jornada.llm.tokenization import to_uint32_ids
from jornada.operators.batches import small_batches, map_partition_rows
from jornada.session import materialize


def pack_sequences(
    tokens: DataFrame, max_seq_len: int = 4096, max_classes: int = 256
) -> DataFrame:
    """Split the output of ``tokenize`` into pieces and assign each to a sequence of at most ``max_seq_len`` tokens.

    Returns ``doc_id``, ``start`` (in the document), ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` (from 0)
    and ``offset`` (in the sequence, contiguous from 0). Each token belongs to exactly one piece.

    Documents are split every ``max_seq_len`` tokens, and piece lengths are binned into at most ``max_classes``
    classes. Pieces not covered by the plan are concatenated and split at sequence boundaries to reduce padding.

    Each row is treated as a separate document, even if it is a duplicate or has a null id. Rows without tokens are
    dropped, other columns are ignored, and empty input produces empty output.
    """
    non_empty = tokens.select("doc_id", "n_tokens", "ids").filter(col("n_tokens") > 0)
    with small_batches(tokens.sparkSession):
        indexed_docs = materialize(
            non_empty.withColumn("row", monotonically_increasing_id())
        )
    starts = explode(sequence(lit(0), col("n_tokens") - 1, lit(max_seq_len)))
    splits = indexed_docs.select("row", "doc_id", "n_tokens", starts.alias("start"))
    pieces = splits.withColumn(
        "length", least(col("n_tokens") - col("start"), lit(max_seq_len))
    ).drop("n_tokens")

    histogram = np.zeros(max_seq_len + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    assigned = _assign_sequences(
        _rank_pieces_by_length(pieces), histogram, plan_packing(histogram, max_classes)
    )

    running_window = (
        Window.partitionBy("sequence_id")
        .orderBy("order", "length")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    layout = assigned.withColumn(
        "offset", F.sum("length").over(running_window) - col("length")
    )
    id_bytes = expr("octet_length(ids) div n_tokens")
    ids = substring(
        "ids",
        (col("start") * id_bytes + 1).cast("int"),
        (col("length") * id_bytes).cast("int"),
    )
    return indexed_docs.join(layout, "row").select(
        "doc_id",
        "start",
        "length",
        ids.alias("ids"),
        col("n_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
    )


def assemble_sequences(
    pieces: DataFrame, max_seq_len: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Assemble the output of ``pack_sequences`` into one row per sequence.

    Each row has ``input_ids``, and ``piece_lengths`` for masking attention across pieces. A sequence is padded to
    ``max_seq_len`` unless its length is a power of two, which is already a valid batch shape.
    """

    def assemble_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for sequence_id, sequence_rows in groupby(rows, itemgetter(0)):
            parts = [to_uint32_ids(ids, length) for _, _, length, ids in sequence_rows]
            ids = np.concatenate(parts).tolist()
            padding = 0 if len(ids).bit_count() == 1 else max_seq_len - len(ids)
            yield sequence_id, ids + [pad_id] * padding, [len(part) for part in parts]

    partitioned = pieces.select("sequence_id", "offset", "length", "ids").repartition(
        "sequence_id"
    )
    schema = "sequence_id long, input_ids array<int>, piece_lengths array<int>"
    return map_partition_rows(
        partitioned.sortWithinPartitions("sequence_id", "offset"),
        assemble_partition,
        schema,
    )


def _rank_pieces_by_length(pieces: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0. Salting avoids sorting all pieces of one length in a single task."""
    salted = with_salt(pieces, "row", "start")
    counts = salted.groupBy("length", SALT).count()
    salt_offset = F.sum("count").over(Window.partitionBy("length").orderBy(SALT)) - col(
        "count"
    )
    local_rank = (
        row_number().over(
            Window.partitionBy("length", SALT).orderBy("doc_id", "row", "start")
        )
        - 1
    )
    joined = salted.join(
        counts.select("length", SALT, salt_offset.alias("before")), ["length", SALT]
    )
    return joined.select(
        "row", "start", "length", (col("before") + local_rank).alias("rank")
    )


def _assign_sequences(
    ranked: DataFrame, histogram: np.ndarray, plan: PackingPlan
) -> DataFrame:
    """Assign each piece a sequence id and sort order. Leftover pieces crossing a sequence boundary are split in two."""
    max_seq_len = len(histogram) - 1
    n_planned = sum(repeats for repeats, _ in plan.recipes)
    lengths, slots = _build_plan_tables(ranked.sparkSession, histogram, plan)
    class_rank = col("class_before") + col("rank")
    in_slot = (col("class") == col("slot_class")) & class_rank.between(
        col("first"), col("last")
    )
    joined = ranked.join(broadcast(lengths), "length").join(
        broadcast(slots), in_slot, "left"
    )

    def make_piece(*values: Column) -> Column:
        return struct(*values).cast(
            "struct<start: long, length: long, sequence_id: long, order: long>"
        )

    def div(dividend: Column, divisor: Column | int) -> Column:
        return call_function("div", dividend, lit(divisor))

    start, length = col("start"), col("length")
    planned = make_piece(
        start,
        length,
        col("first_sequence") + div(class_rank - col("first"), col("copies")),
        class_rank,
    )
    stream_offset = col("tape_origin") + col("rank") * length
    sequence_id = n_planned + div(stream_offset, max_seq_len)
    head_len = least(length, max_seq_len - stream_offset % max_seq_len)
    leftover = array(
        make_piece(start, head_len, sequence_id, stream_offset),
        make_piece(start + head_len, length - head_len, sequence_id + 1, stream_offset),
    )
    parts = when(col("first").isNotNull(), array(planned)).otherwise(leftover)
    return joined.select("row", inline(parts)).filter(length > 0)


def _build_plan_tables(
    spark: SparkSession, histogram: np.ndarray, plan: PackingPlan
) -> tuple[DataFrame, DataFrame]:
    """Convert the plan to two lookup tables: one row per length, and one row per packing pattern and length class.

    The maximum sequence length bounds the size of both tables. Pieces in a class are ranked longest first, and each
    slot covers a range of ranks. Leftover pieces are concatenated into one token stream, where a piece starts at
    its length's ``tape_origin`` plus rank times length.
    """
    slots = []
    allocated = [0] * len(plan.sizes)
    sequence_id = 0
    for repeats, pattern in plan.recipes:
        for length_class, copies in pattern.items():
            first_rank, allocated[length_class] = (
                allocated[length_class],
                allocated[length_class] + repeats * copies,
            )
            slots.append(
                (
                    length_class,
                    first_rank,
                    allocated[length_class] - 1,
                    sequence_id,
                    copies,
                )
            )
        sequence_id += repeats

    lengths = []
    seen = [0] * len(plan.sizes)
    stream_offset = 0
    for length in np.flatnonzero(histogram)[::-1]:
        length_class = np.searchsorted(plan.sizes, length)
        count = histogram[length]
        n_planned = min(max(allocated[length_class] - seen[length_class], 0), count)
        lengths.append(
            (
                length,
                length_class,
                seen[length_class],
                stream_offset - n_planned * length,
            )
        )
        seen[length_class] += count
        stream_offset += (count - n_planned) * length

    def to_dataframe(rows: list[tuple], *names: str) -> DataFrame:
        return spark.createDataFrame(
            pa.table(
                list(np.array(rows, np.int64).reshape(-1, len(names)).T), names=names
            )
        )

    return (
        to_dataframe(lengths, "length", "class", "class_before", "tape_origin"),
        to_dataframe(slots, "slot_class", "first", "last", "first_sequence", "copies"),
    )
