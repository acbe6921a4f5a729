"""Conform input columns to a declared schema and reshape them."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import IntegralType, StructField, StructType


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def column_name(header: str) -> str:
    """Normalise a header into a column name: trim it, lowercase it and replace spaces with underscores."""
    return header.lstrip("\ufeff").strip().lower().replace(" ", "_")


def normalise_names(df: DataFrame) -> DataFrame:
    return df.toDF(*map(column_name, df.columns))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast exactly the columns in ``schema``. Missing columns and failed casts become null."""
    df = normalise_names(df)
    source_types = dict(df.dtypes)

    def build_source_expr(field: StructField) -> str:
        if field.name not in source_types:
            return "null"
        if source_types[field.name] == "string" and isinstance(
            field.dataType, IntegralType
        ):
            # Spreadsheets export whole numbers as '2.0', which does not cast to an integer directly.
            return f"try_cast(`{field.name}` as decimal(38,10))"
        return f"`{field.name}`"

    return df.selectExpr(
        *(
            f"try_cast({build_source_expr(field)} as {field.dataType.simpleString()}) as `{field.name}`"
            for field in schema
        )
    )


def find_column(df: DataFrame, substring: str) -> str | None:
    """Return the first column name that contains ``substring`` (case-insensitive), or None."""
    return next(
        (name for name in df.columns if substring.lower() in name.lower()), None
    )


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise SchemaError(f"Missing columns: {', '.join(missing)}")


def require_type(df: DataFrame, name: str, allowed_types: Sequence[str]) -> None:
    actual_type = dict(df.dtypes)[name]
    if actual_type not in allowed_types:
        raise SchemaError(
            f"Column {name} is {actual_type}; expected {' or '.join(allowed_types)}"
        )


def stack(
    df: DataFrame,
    id_cols: Sequence[Column | str],
    label_col: str,
    variants: Mapping[object, Mapping[str, Column]],
) -> DataFrame:
    """Unpivot to one row per input row and variant. Each variant may define several computed columns."""
    structs = [
        struct(
            lit(variant).alias(label_col),
            *(value.alias(name) for name, value in columns.items()),
        )
        for variant, columns in variants.items()
    ]
    return df.select(*id_cols, inline(array(*structs)))
