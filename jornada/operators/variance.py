"""One-way ANOVA and Tukey's pairwise comparisons, for many analyses at once.

``keys`` identify an analysis and ``group_col`` identifies the groups within it. Observations are scanned
once and aggregated to one row per group; all later steps use those summaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from jornada.domain import SIGNIFICANCE_LEVEL
from jornada.functions.distributions import f_upper_tail, studentised_range_upper_tail
from jornada.functions.numbers import round_float_noise
from jornada.operators.columns import stack
from jornada.operators.joins import null_safe_join
from jornada.operators.partitions import repartition_by_keys
from jornada.operators.summaries import is_non_constant
from jornada.session import materialize

_GROUPS_PER_BLOCK = 64
_SUM_OF_SQUARES_TOLERANCE = 1e-12


def one_way_anova(
    df: DataFrame, keys: Sequence[str], group_col: str, value_col: str
) -> DataFrame:
    """Run a one-way ANOVA per key, returning group count ``k``, sample size ``n``, sums of squares, ``f`` and ``p``.

    ``f``, ``p`` and ``significativo`` are null for a single group or when the within-group variance is zero.
    ``alta`` and ``baja`` are the groups with the highest and lowest mean; ``brecha`` is the difference in means.
    """
    group_stats = _group_summaries(df, keys, group_col, value_col)
    ss_between = F.sum(col("size") * (col("mean") - col("grand_mean")) ** 2)
    highest = F.min(struct(-round_float_noise("mean"), group_col, "mean"))
    lowest = F.min(struct(round_float_noise("mean"), group_col, "mean"))
    k, n = col("k"), col("n")
    return (
        null_safe_join(group_stats, _anova_totals(group_stats, keys), keys)
        .groupBy(*keys, "k", "n")
        .agg(
            when((k > 1) & (ss_between >= _SUM_OF_SQUARES_TOLERANCE), ss_between)
            .otherwise(0.0)
            .alias("sc_entre"),
            F.max("sc_dentro").alias("sc_dentro"),
            F.max("error_variance").alias("error_variance"),
            highest[group_col].alias("alta"),
            lowest[group_col].alias("baja"),
            (highest["mean"] - lowest["mean"]).alias("brecha"),
        )
        .withColumn("f", try_divide("sc_entre", (k - 1) * col("error_variance")))
        .withColumn("p", f_upper_tail(col("f"), k - 1, n - k))
        .withColumn("significativo", col("p") < SIGNIFICANCE_LEVEL)
        .drop("error_variance")
    )


def anova_table(anova_results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reshape ``one_way_anova`` results into an ANOVA table: 'entre', 'dentro' and 'total' rows per testable analysis."""
    ss_between = col("sc_entre")
    ss_within = col("sc_dentro")
    k = col("k").cast("bigint")
    n = col("n")
    null_double = lit(None).cast("double")
    return stack(
        anova_results.filter(col("f").isNotNull()),
        keys,
        "fuente",
        {
            "entre": {
                "sc": ss_between,
                "gl": k - 1,
                "mc": ss_between / (k - 1),
                "f": col("f"),
                "p": col("p"),
            },
            "dentro": {
                "sc": ss_within,
                "gl": n - k,
                "mc": ss_within / (n - k),
                "f": null_double,
                "p": null_double,
            },
            "total": {
                "sc": ss_between + ss_within,
                "gl": n - 1,
                "mc": null_double,
                "f": null_double,
                "p": null_double,
            },
        },
    )


def tukey_comparisons(
    df: DataFrame, keys: Sequence[str], group_col: str, value_col: str
) -> DataFrame:
    """Run the Tukey-Kramer test on each unique pair of groups within an analysis.

    The result has one row per pair, so it suits factors with few levels. Analyses with many
    groups are split into blocks to distribute the comparisons across tasks.
    """
    group_stats = _group_summaries(df, keys, group_col, value_col)
    testable = null_safe_join(
        group_stats,
        _anova_totals(group_stats, keys).filter(col("error_variance").isNotNull()),
        keys,
    )
    num_blocks = ceil(col("k") / _GROUPS_PER_BLOCK)

    def suffix_columns(suffix: str) -> list:
        aliases = {group_col: group_col, "size": "n", "mean": "media"}
        return [
            *keys,
            *(col(name).alias(f"{alias}_{suffix}") for name, alias in aliases.items()),
        ]

    left = testable.select(
        *suffix_columns("a"),
        "k",
        "n",
        "error_variance",
        pmod(xxhash64(group_col), num_blocks).alias("_block"),
    )
    right = testable.select(
        *suffix_columns("b"), explode(sequence(lit(0), num_blocks - 1)).alias("_block")
    )
    standard_error = sqrt(col("error_variance") / 2 * (1 / col("n_a") + 1 / col("n_b")))
    return (
        repartition_by_keys(left, *keys, "_block")
        .join(right.hint("shuffle_hash"), [*keys, "_block"])
        .filter(col(f"{group_col}_a") < col(f"{group_col}_b"))
        .withColumn("diferencia", col("media_b") - col("media_a"))
        .withColumn("q", F.abs("diferencia") / standard_error)
        .withColumn(
            "p_ajustada",
            studentised_range_upper_tail(col("q"), col("k"), col("n") - col("k")),
        )
        .withColumn("significativo", col("p_ajustada") < SIGNIFICANCE_LEVEL)
        .drop("_block", "k", "n", "error_variance")
    )


def _group_summaries(
    df: DataFrame, keys: Sequence[str], group_col: str, value_col: str
) -> DataFrame:
    return materialize(
        df.filter(col(group_col).isNotNull() & col(value_col).isNotNull())
        .groupBy(*keys, group_col)
        .agg(
            count("*").alias("size"),
            when(is_non_constant(value_col), avg(value_col))
            .otherwise(F.min(value_col))
            .alias("mean"),
            when(is_non_constant(value_col), var_pop(value_col) * count("*"))
            .otherwise(0.0)
            .alias("squares"),
        )
    )


def _anova_totals(group_stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    k = count("*")
    n = F.sum("size")
    ss_within = F.sum("squares")
    return group_stats.groupBy(*keys).agg(
        k.cast("int").alias("k"),
        n.alias("n"),
        (F.sum(col("size") * col("mean")) / n).alias("grand_mean"),
        ss_within.alias("sc_dentro"),
        when((k > 1) & (ss_within > 0), try_divide(ss_within, n - k)).alias(
            "error_variance"
        ),
    )
