"""Sanitize table and column names to snake_case."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    btrim,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    nullif,
    regexp_replace,
    sequence,
    size,
    transform,
    when,
)


def snake_case(text: Column) -> Column:
    """Convert to snake_case, or null if empty: ``Base salary``/``baseSalary`` -> ``base_salary``, ``2FA`` -> ``c_2fa``."""
    underscored = regexp_replace(text, "(?<=[a-z])(?=[A-Z])|[^A-Za-z0-9]+", "_")
    name = lower(btrim(underscored, lit("_")))
    return nullif(regexp_replace(name, r"\A(?=[0-9])", "c_"), lit(""))


def safe_names(
    texts: Column, taken: Sequence[str] = (), unnamed: str = "col"
) -> Column:
    """Convert an array of strings to unique snake_case names, preserving order.

    A string that is empty after sanitizing gets a positional name such as ``col_3``. A name that collides with
    ``taken`` or with an earlier name gets the first available suffix: ``_2``, ``_3`` and so on.
    """

    def sanitize_name(text: Column, index: Column) -> Column:
        return coalesce(
            snake_case(text), concat(lit(f"{unnamed}_"), (index + 1).cast("string"))
        )

    def append_unique(acc: Column, name: Column) -> Column:
        suffixes = sequence(lit(2), size(acc) + 2)
        candidates = transform(
            suffixes, lambda suffix: concat_ws("_", name, suffix.cast("string"))
        )
        first_available = get(array_except(candidates, acc), 0)
        return concat(
            acc, array(when(array_contains(acc, name), first_available).otherwise(name))
        )

    reserved = array(*[lit(name) for name in taken]).cast("array<string>")
    return F.slice(
        aggregate(transform(texts, sanitize_name), reserved, append_unique),
        len(taken) + 1,
        size(texts),
    )


def loose_name(text: Column) -> Column:
    """Normalize a name to lowercase letters and digits so that a header matches its sanitized column name."""
    return regexp_replace(
        lower(regexp_replace(text, "[^A-Za-z0-9]+", "")), r"\A(?=[0-9])", "c"
    )
