"""Predict column types with a model trained on the declared types of existing tables.

Rule-based inference only sees that ``00412`` is all digits. A model can learn that columns with similar names and
zero-padding were declared as strings. Each column is represented as a bag of tokens describing its header and values,
and used to fit multinomial naive Bayes. Training takes one pass and is deterministic because it only sums integers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    avg,
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    get,
    least,
    length,
    lit,
    log2,
    split,
    substring_index,
    try_divide,
    when,
)

from quayload.functions.names import snake_case
from quayload.operators import csv_files
from quayload.operators.inference import inferred_type, type_evidence

NUM_HASH_FEATURES = 1 << 14
# Keep smoothing low, or the many unused hash buckets would outweigh the counts from small training sets.
SMOOTHING = 0.001


def extract_column_tokens(records_df: DataFrame) -> DataFrame:
    """Return ``(file_id, column_no, words)`` per column of each readable CSV, based on its header and all values."""
    value = col("value")
    evidence_df = type_evidence(
        csv_files.explode_cells(csv_files.extract_data_records(records_df)),
        csv_files.FILE_COLUMN_KEYS,
        count_if(value.rlike(r"\A0\d++\z")).alias("zero_padded"),
        F.min(length(value)).alias("shortest"),
        F.max(length(value)).alias("longest"),
    )
    format_counts = {
        "boolean": col("booleans"),
        "integer": col("bigints"),
        "decimal": col("plain_numbers") - col("bigints"),
        "exponent": col("numbers") - col("plain_numbers"),
        "date": col("iso_dates") + col("dmy_dates"),
        "timed": col("timed_values"),
        "padded": col("zero_padded"),
    }
    column_name = coalesce(snake_case(col("header_text")), lit(""))
    features = {
        "name": column_name,
        "strict": substring_index(inferred_type(), "(", 1),
        "scale": least("max_scale", lit(6)),
        "length": ceil(log2("longest")),
        "fixed": col("shortest") == col("longest"),
        **{
            format_name: _bucketize_share(count)
            for format_name, count in format_counts.items()
        },
    }
    tokens = concat(
        array_compact(
            array(
                *[
                    concat(lit(f"{feature}="), expr.cast("string"))
                    for feature, expr in features.items()
                ]
            )
        ),
        split(column_name, "_"),
    )
    columns_df = csv_files.header_columns(records_df).join(
        evidence_df, csv_files.FILE_COLUMN_KEYS, "left"
    )
    return columns_df.select("file_id", "column_no", tokens.alias("words"))


@dataclass(frozen=True)
class ColumnTypeModel:
    """A column type classifier over the ``words`` produced by ``extract_column_tokens``."""

    labels: tuple[str, ...]
    bayes: NaiveBayesModel | None

    @classmethod
    def fit(cls, columns_df: DataFrame, label_col: str) -> ColumnTypeModel:
        """Train on the rows that have a non-null type name in ``label_col``."""
        labelled_df = columns_df.filter(col(label_col).isNotNull())
        labels = sorted(
            name for (name,) in labelled_df.select(label_col).distinct().collect()
        )
        if len(labels) < 2:
            return cls(tuple(labels), None)
        training_df = _with_features(labelled_df).withColumn(
            "_label", array_position(lit(labels), col(label_col)) - 1
        )
        estimator = NaiveBayes(
            featuresCol="_features",
            labelCol="_label",
            predictionCol="_prediction",
            probabilityCol="",
            rawPredictionCol="",
            smoothing=SMOOTHING,
        )
        return cls(tuple(labels), estimator.fit(training_df))

    def predict(self, columns_df: DataFrame) -> DataFrame:
        """Add ``predicted_type``, which is null only if the training data had no labels."""
        if self.bayes is None:
            return columns_df.withColumn(
                "predicted_type", lit(next(iter(self.labels), None)).cast("string")
            )
        predicted_type = get(lit(list(self.labels)), col("_prediction").cast("int"))
        return self.bayes.transform(_with_features(columns_df)).select(
            *columns_df.columns, predicted_type.alias("predicted_type")
        )


def accuracy(predictions_df: DataFrame, label_col: str) -> DataFrame:
    """Return one row with the number of labelled ``columns`` and the prediction ``accuracy`` on them."""
    is_correct = (col("predicted_type") == col(label_col)).cast("int")
    return predictions_df.agg(
        F.count(label_col).alias("columns"), avg(is_correct).alias("accuracy")
    )


def _bucketize_share(count: Column) -> Column:
    share = try_divide(count, "value_count")
    return (
        when(share == 0, "none")
        .when(share < 0.1, "few")
        .when(share < 0.8, "some")
        .when(share >= 0.8, "most")
    )


def _with_features(columns_df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="words", outputCol="_features", numFeatures=NUM_HASH_FEATURES
    ).transform(columns_df)
