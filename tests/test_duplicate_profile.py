"""Tests that duplicate counts are exact and partition size does not grow with the table."""

import re
import struct

import pyarrow as pa

from jornada.operators.quality import duplicate_profile
from tests.support import NAN, collect_sorted_tuples


def test_shuffles_before_aggregating_and_scales_partitions_with_row_count(
    spark, capsys
):
    for n_rows, n_partitions in ((5_000_000, 10), (50_000_000, 100)):
        duplicate_profile(
            spark.range(n_rows).selectExpr("id % 3 as file", "id / 7 as value"),
            ["file"],
        ).explain()
        physical_plan = capsys.readouterr().out
        plan_nodes = re.findall(r"- (Exchange|HashAggregate)\b", physical_plan)
        assert plan_nodes[-1] == "Exchange" and plan_nodes.count("Exchange") == 2
        assert f", {n_partitions}), REPARTITION_BY_NUM" in physical_plan


def test_counts_equal_values_as_duplicates_regardless_of_bit_pattern(spark):
    (noncanonical_nan,) = struct.unpack(">d", bytes.fromhex("fff8000000000001"))
    values = [NAN, noncanonical_nan, NAN, 0.0, -0.0, None, None, 1.0]
    arrow_table = pa.Table.from_pylist(
        [
            {"file": file, "value": value}
            for file in (None, *range(9))
            for value in values
        ]
    )
    profile_df = duplicate_profile(spark.createDataFrame(arrow_table), ["file"])
    assert collect_sorted_tuples(profile_df) == [
        (file, 8, 4, 4, 3, 3) for file in (None, *range(9))
    ]
