"""DataFrame-level text cleansing, strict casting, column renaming and row serialization."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, struct, when
from pyspark.sql.types import StringType, StructType

from quayload.functions.csv_text import render_field
from quayload.functions.literals import parse_as
from quayload.functions.names import safe_names
from quayload.functions.text import cleanse
from quayload.functions.values import as_text, column, plain_hash, safe_hash
from quayload.session import create_single_row_df


def map_text_columns(
    df: DataFrame, transform: Callable[[Column], Column] = cleanse
) -> DataFrame:
    """Apply ``transform`` to every string column."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: transform(column(name)) for name in string_cols})


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns in ``schema``, cleanse them and strictly cast them from strings.

    Values that fail to cast become null, and their column names are listed in the comma-separated ``bad_columns``.
    """
    cleansed_df = map_text_columns(df.select(*map(column, schema.names)))
    casts = {
        f"_value{index}": parse_as(column(field.name), field.dataType)
        for index, field in enumerate(schema)
    }
    name_pairs = list(zip(schema.names, casts, strict=True))
    bad_cols = [
        when(column(name).isNotNull() & col(temp_name).isNull(), name)
        for name, temp_name in name_pairs
    ]
    return cleansed_df.withColumns(casts).select(
        *[col(temp_name).alias(name) for name, temp_name in name_pairs],
        concat_ws(",", *bad_cols).alias("bad_columns"),
    )


def normalize_names(
    spark: SparkSession,
    raw_names: Sequence[str],
    reserved_names: Sequence[str] = (),
    default_name: str = "col",
) -> list[str]:
    """Apply ``safe_names`` to a Python list of names."""
    names = safe_names(
        lit(list(raw_names)).cast("array<string>"), reserved_names, default_name
    )
    return create_single_row_df(spark, names).first()[0]


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename the columns to unique snake_case names."""
    return df.toDF(*normalize_names(df.sparkSession, df.columns))


def render_rows(df: DataFrame) -> DataFrame:
    """Add each row serialized as a CSV record (``csv_text``) and as a JSON object including nulls (``json_text``)."""
    csv_fields = [
        render_field(as_text(column(field.name), field.dataType)) for field in df.schema
    ]
    row_struct = struct(*map(column, df.columns))
    return df.withColumns(
        {
            "csv_text": concat_ws(",", *csv_fields),
            "json_text": as_text(row_struct, df.schema),
        }
    )


def fingerprint_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the ``plain_hash`` and the ``safe_hash`` of ``columns``."""
    return df.withColumns(
        {"plain_hash": plain_hash(columns), "safe_hash": safe_hash(columns)}
    )
