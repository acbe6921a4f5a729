"""JDBC reads and writes for a relational database, such as a dashboard backend."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from jornada.operators.joins import null_safe_join
from jornada.session import materialize


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``options`` (user, password, etc.) are passed to Spark's JDBC source unchanged."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(
        self,
        spark: SparkSession,
        table: str,
        partition_col: str,
        bounds: tuple[int, int],
    ) -> DataFrame:
        """Read the whole table in parallel, partitioned on a numeric column. ``bounds`` only set the stride."""
        return spark.read.jdbc(
            self.url,
            table,
            partition_col,
            *bounds,
            self.connections,
            properties=dict(self.options)
        )

    def append_new(
        self,
        df: DataFrame,
        table: str,
        key_cols: Sequence[str],
        partition_col: str,
        bounds: tuple[int, int],
    ) -> int:
        """Insert rows whose key is not yet in the table, which must exist, and return the number inserted.

        The new rows are materialized first, so a retried task does not compare against a partially written table.
        """
        existing_keys = self.read(df.sparkSession, table, partition_col, bounds).select(
            *key_cols
        )
        new_rows = materialize(null_safe_join(df, existing_keys, key_cols, "left_anti"))
        properties = {**self.options, "numPartitions": str(self.connections)}
        new_rows.write.jdbc(self.url, table, "append", properties)
        return new_rows.count()
