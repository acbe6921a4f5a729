"""Parquet tables with a declared schema, a key and idempotent writes."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    desc,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from jornada.operators.columns import SchemaError
from jornada.operators.joins import null_safe_join
from jornada.operators.partitions import group_bounded, required_task_count
from jornada.sources import filesystem, versions


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so it can eliminate joins with it."""
    return spark.range(1).limit(0).select().to(schema)


@dataclass(frozen=True)
class Table:
    """Base class for append-only and replaceable tables. A table that does not exist yet reads as empty.

    ``partition_by`` lists columns from the schema or from ``derived``. Derived columns are SQL expressions over
    the key that are used only for partitioning.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    partition_by: Sequence[str] = ()
    derived: Mapping[str, str] = field(default_factory=dict)

    def create(self) -> None:
        """Create the table directory and record its schema and partitioning, if not already present.

        Raises ``SchemaError`` if existing data is partitioned differently, because a load would miss stored keys.
        """
        schema_path = f"{self.path}/{'.'.join(['_schema', *self.partition_by, 'json'])}"
        if not filesystem.exists(self.spark, schema_path):
            if self.has_rows():
                raise SchemaError(
                    f"{self.path} is not partitioned by {list(self.partition_by)}; load it anew"
                )
            filesystem.write_text(self.spark, schema_path, self.schema.json())

    def has_rows(self) -> bool:
        return bool(self._versions())

    def read(self, among: Column | None = None) -> DataFrame:
        """Read the current rows. The optional ``among`` filter may reference derived columns and ``version``."""
        return self._scan(self._versions(), among).select(*self.schema.names)

    def written_after_now(self) -> Column:
        """Return a predicate for a later ``read`` that matches only rows written after this call."""
        return col("version") > max(map(versions.number, self._versions()), default=0)

    def reach(self, df: DataFrame, **metrics: Column) -> tuple[Column, dict[str, Any]]:
        """Return a pruning predicate covering the partitions and key ranges of ``df``, and the ``metrics`` values.

        The bounds are literals, which enables partition pruning and row group skipping. Columns missing from
        ``df`` are unconstrained. The aggregates in ``metrics`` are computed in the same pass.
        """
        derived_df = self._with_derived(df)
        partition_cols = [
            name for name in self.partition_by if name in derived_df.columns
        ]
        range_cols = [
            name
            for name in self.key
            if name in df.columns and name not in partition_cols
        ]
        bounds = {name: collect_set(name) for name in partition_cols}
        bounds.update({name: array(F.min(name), F.max(name)) for name in range_cols})
        stats = derived_df.agg(
            *(
                struct(values, bool_or(isnull(name))).alias(name)
                for name, values in bounds.items()
            ),
            *(metric.alias(name) for name, metric in metrics.items()),
        ).first()

        def build_predicate(name: str) -> Column:
            values, has_null = stats[name]
            in_bounds = (
                col(name).isin(values)
                if name in partition_cols
                else col(name).between(*values)
            )
            return in_bounds | isnull(name) if has_null else in_bounds

        return reduce(operator.and_, map(build_predicate, bounds)), {
            name: stats[name] for name in metrics
        }

    def compact(self) -> int:
        """Rewrite the current rows as a single snapshot, so that reads skip earlier versions."""
        df = self.read()
        return self._write(
            df if self.partition_by else df.hint("rebalance"), snapshot=True
        )

    def _versions(self) -> list[str]:
        return versions.list_current_versions(self.spark, self.path)

    def _with_derived(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", *(f"int({expr}) as {name}" for name, expr in self.derived.items())
        )

    def _scan(self, version_paths: list[str], among: Column | None) -> DataFrame:
        read_schema = StructType(
            [
                *self.schema,
                *(
                    StructField(name, IntegerType())
                    for name in (*self.derived, "version")
                ),
            ]
        )
        if not version_paths:
            return create_empty_df(self.spark, read_schema)
        df = (
            self.spark.read.schema(read_schema)
            .option("basePath", self.path)
            .parquet(*version_paths)
        )
        return df if among is None else df.filter(among)

    def _write(self, df: DataFrame, snapshot: bool = False) -> int:
        if self.partition_by:
            # Rebalance so that tasks do not each write a small file to every partition. Large partitions are still split.
            df = self._with_derived(df).hint("rebalance", *self.partition_by)
        return self._write_version(df, snapshot)

    def _write_version(self, df: DataFrame, snapshot: bool = False) -> int:
        self.create()
        version_path = versions.get_next_version_path(self.spark, self.path)
        observation = Observation()
        df.observe(observation, count("*").alias("rows")).write.partitionBy(
            *self.partition_by
        ).parquet(version_path)
        row_count = observation.get["rows"]
        if row_count:
            versions.commit(self.spark, version_path, snapshot)
        return row_count


class AppendOnlyTable(Table):
    """A table whose rows are immutable once written."""

    def append_new(self, df: DataFrame, among: Column | None = None) -> int:
        """Append rows whose key is not in the table and return their count. Missing columns are filled with nulls.

        ``among`` filters the existing rows checked for matching keys; it defaults to the predicate from ``reach``.
        """
        df = df.to(self.schema)
        if self.has_rows():
            existing_df = self.read(self.reach(df)[0] if among is None else among)
            df = null_safe_join(
                df, existing_df.select(*self.key), self.key, "left_anti"
            )
        return self._write(df)

    def append_distinct(
        self, df: DataFrame, among: Column, row_count: int
    ) -> tuple[int, int]:
        """Like ``append_new``, but also deduplicate the ``row_count`` input rows, writing one row per new key.

        Returns the counts of distinct input keys that were inserted and that already existed. Keys are compared
        first. Full rows are shuffled once, and only for partitions with new keys: the same shuffle removes
        duplicates and existing keys and sets the file layout. A row's key must determine its partition.
        """
        existing_keys_df = self.read(among).select(
            *self.key, lit(True).alias("_stored")
        )
        incoming_df = df.to(self.schema).withColumn("_stored", lit(False))
        combined_df = self._with_derived(
            incoming_df.unionByName(existing_keys_df, allowMissingColumns=True)
        )
        partition_stats = self._count_keys(
            combined_df, row_count + existing_keys_df.count()
        )
        matched_key_count = sum(partition["_known"] for partition in partition_stats)
        partitions_to_write = [
            partition for partition in partition_stats if partition["_new"]
        ]
        if not partitions_to_write:
            self.create()
            return 0, matched_key_count

        # Put the most granular key column first, so that the sort rarely has to compare the others.
        dedup_window = Window.partitionBy(*reversed(self.key), "_task").orderBy(
            desc("_stored")
        )
        ranked_df = self._deal(combined_df, partitions_to_write).withColumn(
            "_rank", row_number().over(dedup_window)
        )
        new_df = ranked_df.filter((col("_rank") == 1) & ~col("_stored"))
        return (
            self._write_version(new_df.select(*self.schema.names, *self.derived)),
            matched_key_count,
        )

    def _count_keys(self, df: DataFrame, row_count: int) -> list[Row]:
        """Count, per partition, all rows (``_rows``) and the incoming keys that are new (``_new``) or stored (``_known``)."""
        total_count = col("_copies")
        stored_count = col("_stored_copies")
        return (
            group_bounded(
                df, [*dict.fromkeys([*self.key, *self.partition_by])], row_count
            )
            .agg(
                count("*").alias("_copies"), count_if("_stored").alias("_stored_copies")
            )
            .groupBy(*self.partition_by)
            .agg(
                F.sum(total_count).alias("_rows"),
                count_if(stored_count == 0).alias("_new"),
                count_if((stored_count > 0) & (stored_count < total_count)).alias(
                    "_known"
                ),
            )
            .collect()
        )

    def _deal(self, df: DataFrame, partition_stats: list[Row]) -> DataFrame:
        """Keep the given partitions and repartition each by key hash over its own task range, sized by row count."""
        task_ranges, total_tasks = [], 0
        for partition in partition_stats:
            task_count = required_task_count(partition["_rows"])
            task_ranges.append(
                {
                    **{name: partition[name] for name in self.partition_by},
                    "_first": total_tasks,
                    "_tasks": task_count,
                }
            )
            total_tasks += task_count
        ranges_schema = df.select(
            *self.partition_by, lit(0).alias("_first"), lit(0).alias("_tasks")
        ).schema
        ranges_df = broadcast(
            self.spark.createDataFrame(pa.Table.from_pylist(task_ranges), ranges_schema)
        )
        task_id = col("_first") + pmod(xxhash64(*self.key), "_tasks").cast("int")
        assigned_df = null_safe_join(df, ranges_df, self.partition_by).select(
            *df.columns, task_id.alias("_task")
        )
        return assigned_df.repartitionById(total_tasks, "_task")


class ReplaceableTable(Table):
    """A merge-on-read table in which each write replaces all existing rows with matching keys.

    Superseded rows add to the read cost until the table is compacted.
    """

    def replace(self, df: DataFrame) -> int:
        """Atomically upsert by key, writing only the rows in ``df``. Returns the number of rows written."""
        return self._write(df.to(self.schema))

    def read(self, among: Column | None = None) -> DataFrame:
        """Read the latest version of each key's rows, optionally only for the keys matching ``among``."""
        version_paths = self._versions()
        df = self._scan(version_paths, among)
        if len(version_paths) > 1:
            latest_versions_df = df.groupBy(*self.key).agg(
                F.max("version").alias("version")
            )
            df = null_safe_join(
                df, latest_versions_df, [*self.key, "version"], "left_semi"
            )
        return df.select(*self.schema.names)
