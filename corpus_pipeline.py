"""Build packed training sequences from raw documents: quality filtering, deduplication, decontamination and packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of Parquet tables, including ``labels``
and ``benchmark``. Every stage except the last filters rows and preserves the input schema. An empty corpus produces
empty output at every stage. Each stage's output is checkpointed as Parquet in the shared directory, so losing an
executor only requires recomputing part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayload.llm import (
    decontamination,
    near_duplicates,
    quality_classifier,
    quality_rules,
)
from quayload.llm.frames import (
    unique_column_name,
    repartition_small_input,
    stored,
    exclude_docs,
)
from quayload.llm.labels import QUALITY
from quayload.llm.queries import packing_report
from quayload.sources.tables import read_table

# Smaller than the default because executors still hold memory from earlier stages during tokenization.
_WORD_CACHE_SIZE = 340_000


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that score below the quality threshold. If there are no training labels, nothing is dropped."""
    model = quality_classifier.train(
        docs, QUALITY.training_labels(read_table(spark, sf_dir, "labels"))
    )
    score_col = unique_column_name(docs, "score")
    return (
        model.score(docs, score_col)
        .filter(col(score_col) >= QUALITY.threshold)
        .drop(score_col)
    )


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows for each document ID that fails the weighted quality rules. Null and empty documents fail."""
    return exclude_docs(docs, quality_rules.assess_quality(docs).filter(~col("kept")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest document ID per cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows for each document ID whose text contains a benchmark item."""
    return exclude_docs(
        docs, decontamination.find_matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into chunks and assign each chunk a position in a training sequence."""
    return packing_report(docs, _WORD_CACHE_SIZE)


STAGES = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks."""
    docs = repartition_small_input(read_table(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
