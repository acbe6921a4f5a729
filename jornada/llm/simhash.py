"""64-bit SimHash fingerprints of word windows, and join keys for multi-index Hamming search."""

from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, shiftleft, shiftrightunsigned

from jornada.llm.expressions import evaluate_once

_BLOCKS = 4
_BLOCK_BITS = 16


def with_fingerprint(windows: DataFrame, widths: list[int]) -> DataFrame:
    """Add ``fingerprint``, the bitwise majority of the ``width`` elements of ``hashes`` beginning at ``start``.

    ``widths`` lists the window widths in the input, which must be odd. Instead of using 64 counters, a tree of full
    adders counts all bits in parallel, one layer per projection. Votes are padded to a length of 2**n - 1 with equal
    numbers of all-one and all-zero values, so the majority is the most significant bit of the count.
    """
    input_columns = windows.columns
    n_count_bits = max(widths).bit_length()
    slots = range(2**n_count_bits - 1)
    padding = ", ".join(f"{-(slot % 2)}L" for slot in slots)
    windows = windows.withColumn(
        "_votes",
        evaluate_once(expr(f"slice(hashes, start + 1, width) || array({padding})")),
    )
    bit_exprs = [
        [f"coalesce(get(_votes, {slot}), 0)" for slot in slots],
        *([] for _ in range(n_count_bits - 1)),
    ]
    while not bit_exprs[-1]:
        aliases = [
            [f"_digit_{bit}_{n}" for n in range(len(addends))]
            for bit, addends in enumerate(bit_exprs)
        ]
        windows = windows.selectExpr(
            *input_columns, *map("{} AS {}".format, chain(*bit_exprs), chain(*aliases))
        )
        bit_exprs = [addends[len(addends) // 3 * 3 :] for addends in aliases]
        for bit, addends in enumerate(aliases):
            for a, b, c in zip(addends[0::3], addends[1::3], addends[2::3]):
                bit_exprs[bit].append(f"{a} ^ {b} ^ {c}")
                bit_exprs[bit + 1].append(f"({a} & {b}) | ({c} & ({a} | {b}))")
    return windows.selectExpr(*input_columns, f"{bit_exprs[-1][0]} AS fingerprint")


def block_keys(fingerprint: Column, width: Column) -> list[Column]:
    """Return one join key per fingerprint block. Only windows of the same width can share a key."""
    return [
        shiftleft((width * _BLOCKS + block).cast("long"), _BLOCK_BITS).bitwiseOR(
            shiftrightunsigned(fingerprint, block * _BLOCK_BITS).bitwiseAND(
                2**_BLOCK_BITS - 1
            )
        )
        for block in range(_BLOCKS)
    ]


def flip_masks(radius: int) -> list[int]:
    """Return the XOR masks to index each block under, so no match within Hamming distance ``radius`` is missed.

    By the pigeonhole principle, matching fingerprints differ by at most ``radius // _BLOCKS`` bits in some block.
    """
    flip_counts = range(radius // _BLOCKS + 1)
    return [
        sum(1 << bit for bit in bits)
        for n in flip_counts
        for bits in combinations(range(_BLOCK_BITS), n)
    ]
