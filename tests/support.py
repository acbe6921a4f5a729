"""Helpers for building small inputs and comparing results."""

import math
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from jornada.sources.schemas import INPUT_SCHEMAS

NAN = float("nan")
FIXED_TIMESTAMP = datetime(2026, 3, 1, 8, 30)


def month(offset: int, year: int = 2020) -> date:
    """Return the first day of the month ``offset`` months after January of ``year``."""
    return date(year + offset // 12, offset % 12 + 1, 1)


def as_arrow(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the input table's schema, filling omitted columns with nulls."""
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table_name]))


def write_inputs(data_dir: Path, **tables: list[dict]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(as_arrow(table_name, rows), data_dir / f"{table_name}.parquet")
    return str(data_dir)


def make_rate_row(
    row_id: int,
    territory_id: int,
    period: date,
    unemployment_rate,
    employment_rate=58.0,
    participation_rate=64.0,
) -> dict:
    return {
        "fila_id": row_id,
        "territorio_id": territory_id,
        "anio": period.year,
        "mes": period.month,
        "fecha": period,
        "tasa_desocupacion": unemployment_rate,
        "tasa_ocupacion": employment_rate,
        "tasa_global_participacion": participation_rate,
        "fuente_archivo": "serie.csv",
        "recibido": FIXED_TIMESTAMP,
    }


def rate_lines(series: dict[int, list], year: int = 2020, start: int = 0) -> list[dict]:
    """Build rows for consecutive months from each territory's unemployment rates."""
    observations = [
        (key, month(start + index, year), value)
        for key in series
        for index, value in enumerate(series[key])
    ]
    return [
        make_rate_row(row_id, *observation)
        for row_id, observation in enumerate(observations)
    ]


def two_year_start(values) -> tuple:
    level = np.mean(values[:12])
    return (
        level,
        (np.mean(values[12:24]) - level) / 12,
        [value - level for value in values[:12]],
    )


def run_reference_holt_winters(
    values, alpha, beta, gamma, level, trend, seasonal
) -> SimpleNamespace:
    """Run Holt-Winters sequentially and return the one-step errors, final level and six-month forecast."""
    seasonal, errors, level = list(seasonal), [], level + 0 * alpha
    for index, value in enumerate(values):
        error = value - (level + trend + seasonal[index % 12])
        level, trend = level + trend + alpha * error, trend + alpha * beta * error
        seasonal[index % 12] = seasonal[index % 12] + gamma * error
        errors.append(error)
    forecasts = [
        level + (step + 1) * trend + seasonal[(len(values) + step) % 12]
        for step in range(6)
    ]
    return SimpleNamespace(errors=np.array(errors), level=level, forecasts=forecasts)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*(columns or "*")).collect()), key=_row_sort_key)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            if (path := Path(data_dir, f"{table_name}.parquet")).exists():
                connection.read_parquet(str(path)).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert _normalise_types(actual) == _normalise_types(expected)
    assert actual.num_rows == expected.num_rows
    sort_columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    actual_rows, expected_rows = (
        sorted(
            zip(*(table[name].to_pylist() for name in sort_columns)), key=_row_sort_key
        )
        for table in (actual, expected)
    )
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if a != b and not all(map(_is_close, a, b))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ in {sort_columns}, such as {mismatches[:3]}"


def _normalise_types(table: pa.Table) -> list[pa.DataType]:
    return [
        pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    ]


def _row_sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _is_close(a, b) -> bool:
    return a == b or (
        isinstance(a, float)
        and isinstance(b, float)
        and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    )
