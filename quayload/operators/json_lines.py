"""Parse newline-delimited JSON into declared fields."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from quayload.functions.json_text import parse_object, get_value_at_path
from quayload.functions.text import is_blank
from quayload.functions.values import evaluate_once


class JsonField(NamedTuple):
    """A field's JSON path and the function that extracts its value from a variant, such as ``as_bigint``."""

    path: tuple[str, ...]
    read: Callable[[Column], Column]


def parse_json_lines(
    lines_df: DataFrame, fields: Mapping[str, JsonField], text_col: str = "payload"
) -> DataFrame:
    """Parse non-blank lines, replacing ``text_col`` with ``is_object`` and the declared ``fields``.

    Each line is parsed once. A field that is missing or has the wrong type is null and does not affect other fields.
    """
    json_object = parse_object(col(text_col), lines_df.sparkSession)
    parsed_df = lines_df.filter(~is_blank(col(text_col))).withColumn(
        "_object", evaluate_once(json_object)
    )
    return parsed_df.select(
        *[name for name in lines_df.columns if name != text_col],
        col("_object").isNotNull().alias("is_object"),
        *[
            field.read(get_value_at_path(col("_object"), *field.path)).alias(name)
            for name, field in fields.items()
        ],
    )
