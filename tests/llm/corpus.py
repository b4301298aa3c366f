"""Small synthetic corpora for the tests."""

from __future__ import annotations

import itertools
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, spark_partition_id, when

_SYLLABLES = "ka lo mi nu pe ra si to vu we ban dor fil gam hes".split()
_CONTENT_WORDS = [
    "".join(parts)
    for size in (2, 3)
    for parts in itertools.product(_SYLLABLES, repeat=size)
]
_FUNCTION_WORDS = "the of and to a in is that".split()

# Output and temporary column names used by the operators, for testing name collisions.
CLASHING_NAMES = (
    "score label counts _counts votes kept shard slot key _key _places _copy position rank _rank _run _row _rejected "
    "class_id node bag tile weight start length piece part digest original hit n_items _score "
    "_origin _position _turn count copies"
).split()


def words(seed: int, num_words: int) -> list[str]:
    """Generate lowercase words without punctuation, about 30% of which are function words."""
    rng = random.Random(seed)
    return [
        rng.choice(_FUNCTION_WORDS if rng.random() < 0.3 else _CONTENT_WORDS)
        for _ in range(num_words)
    ]


def generate_prose(seed: int, num_words: int = 120) -> str:
    """Format the output of ``words`` as sentences and lines."""
    sentences = [
        " ".join(batch).capitalize() + "."
        for batch in itertools.batched(words(seed, num_words), 11)
    ]
    return "\n".join(" ".join(line) for line in itertools.batched(sentences, 4))


def create_corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame with an extra column for each name in ``CLASHING_NAMES``."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    return docs.withColumns({name: lit("mine") for name in CLASHING_NAMES})


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank, very long, duplicate and non-ASCII text, a duplicate row and a null ID."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\n "),
        (4, generate_prose(4, 60_000)),
        (5, generate_prose(5)),
        (5, generate_prose(5)),
        (6, generate_prose(5)),
        (None, generate_prose(7)),
        (-8, "naïve 東京 🙂 x y"),
    ]


def create_skewed_corpus(spark: SparkSession, num_rows: int = 3000) -> DataFrame:
    """Create a multi-partition corpus where a third of the rows are identical and another third have a null ID."""
    bucket = col("id") % 3
    text = format_string("text number %d", "id")
    return spark.range(0, num_rows, 1, 16).select(
        when(bucket == 0, col("id")).when(bucket == 1, 1).alias("doc_id"),
        when(bucket == 1, generate_prose(1)).otherwise(text).alias("text"),
        lit("web").alias("source"),
    )


def get_max_partition_rows(df: DataFrame) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "Arrow"))
