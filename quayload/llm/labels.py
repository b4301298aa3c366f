"""Holdout splits of the ``labels`` table and classification thresholds for the built-in jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32


@dataclass(frozen=True)
class Target:
    """A target label column. Documents are assigned to folds by id checksum, and one fold is held out from training."""

    column: str
    folds: int
    held_out_fold: int
    threshold: float

    def held_out(self) -> Column:
        """Return whether each row is in the held-out fold. Rows with a null id belong to no fold."""
        fold = crc32(col("doc_id").cast("string").cast("binary")) % self.folds
        return fold.eqNullSafe(self.held_out_fold)

    def training_labels(self, labels: DataFrame) -> DataFrame:
        return labels.filter(~self.held_out()).select(
            "doc_id", col(self.column).alias("label")
        )

    def report(self, scored: DataFrame) -> DataFrame:
        predicted = (col("score") >= self.threshold).cast("int")
        return scored.select(
            "doc_id",
            self.held_out().alias("held_out"),
            "score",
            predicted.alias("predicted"),
        )


QUALITY = Target("quality", folds=5, held_out_fold=0, threshold=0.3)
TOXICITY = Target("toxic", folds=3, held_out_fold=1, threshold=0.7)
