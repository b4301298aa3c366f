"""Near-duplicate document clustering using DartMinHash on word shingles.

Each document is represented as a bag of case-folded shingles, weighted by frequency. Two documents match when their
weighted Jaccard similarity reaches the threshold, and a cluster is a connected component of the match graph. LSH
banding only selects candidates for comparison; every match is verified on the full texts.

1. Documents with identical bags are deduplicated to one representative, so exact duplicates add no further work.
2. Each representative that shares a bucket is assigned an anchor: the best-connected member of its largest bucket.
   Documents with the same anchor are split into tiles of bounded size, and each tile is compared internally and against
   the anchor. This resolves a group of near duplicates in linear time, regardless of its size.
3. If a bucket still contains documents that are neither connected nor in the same tile, those outside its largest
   cluster are also assigned to the bucket's other tiles. This resolves every candidate pair without materializing the
   pairs: a tile emits only one edge per document. Documents with too many unique shingles to match anything are pruned.
   For the rest, this step can be superlinear when many documents are similar but fall below the threshold.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from quayload.llm.components import connected_components
from quayload.llm.darts import WeightedSets, compute_signatures
from quayload.llm.frames import (
    unique_column_name,
    prepare_for_join,
    select_texts,
    exclude_docs,
)
from quayload.llm.hashing import GOLDEN_RATIO_64, expand_counts, hash_words, mix64
from quayload.llm.tasks import Batches, map_texts
from quayload.session import materialize, materialize_and_measure

ShingleBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    With the default bands, a pair shares a bucket with probability 0.9993 at similarity 0.8, and almost 1 at 0.9.
    ``tile_shingles`` is the approximate number of shingles a task compares at a time.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_width: int = 6
    tile_shingles: int = 500_000
    seed: int = 0


def find_duplicate_clusters(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the smallest id in its cluster) and ``is_duplicate`` for each row of ``docs``.

    The threshold is inclusive. A text shorter than a shingle counts as one shingle, so null, empty and blank texts
    form one cluster. Long texts are not truncated. Rows with the same id are treated as one document. A row with a null
    id is a duplicate if an exact copy has an id, and otherwise has no cluster. Other columns are ignored, and empty
    input returns no rows.
    """
    similarity = similarity or SimilarityConfig()
    docs = select_texts(docs)
    sketches = materialize(_compute_sketches(docs, similarity))
    bag_stats = sketches.groupBy("bag").agg(
        F.min("doc_id").alias("first"), count("*").alias("copies")
    )
    doc_nodes = sketches.join(
        prepare_for_join(bag_stats.filter("copies > 1")), "bag", "left"
    )
    doc_nodes = materialize(
        doc_nodes.withColumn("node", coalesce("first", "doc_id")).drop("bag", "first")
    )

    canonical = doc_nodes.filter(col("doc_id") == col("node"))
    representatives = canonical.filter("copies IS NULL").union(
        canonical.filter("copies > 1").distinct()
    )
    members = _find_shared_buckets(
        representatives.select("doc_id", "weight", explode("buckets").alias("bucket"))
    )
    primary_tiles = _assign_primary_tiles(members, similarity.tile_shingles)
    texts = _select_distinct_texts(docs, primary_tiles.select("doc_id"))

    anchors = primary_tiles.select("tile", col("anchor").alias("doc_id")).distinct()
    assignments = (
        primary_tiles.select("tile", "doc_id")
        .union(anchors)
        .withColumn("label", col("doc_id"))
    )
    first_pass = materialize(_compare_tiles(assignments, texts, similarity).distinct())
    labelled = prepare_for_join(
        primary_tiles.join(first_pass, ["tile", "doc_id"]).select(
            "doc_id", "weight", "tile", "label"
        )
    )
    second_pass = _compare_tiles(
        _assign_secondary_tiles(members, labelled, texts, similarity), texts, similarity
    )

    edges = (
        first_pass.union(second_pass)
        .select("doc_id", "label")
        .union(doc_nodes.select("doc_id", "node"))
    )
    roots = connected_components(edges)
    nodes = doc_nodes.select("doc_id", coalesce("doc_id", "node").alias("node")).join(
        roots, "node", "left"
    )
    class_id = coalesce("root", "node")
    is_duplicate = ~class_id.eqNullSafe(col("doc_id"))
    return nodes.select(
        "doc_id", class_id.alias("class_id"), is_duplicate.alias("is_duplicate")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id cannot represent a
    cluster, so they are all kept.
    """
    clusters = find_duplicate_clusters(docs, similarity).filter(
        col("doc_id").isNotNull()
    )
    id_stats = clusters.groupBy("doc_id").agg(
        bool_or("is_duplicate").alias("goes"), count("*").alias("rows")
    )
    affected_ids = materialize(id_stats.filter("goes OR rows > 1"))
    repeated_ids = affected_ids.filter("NOT goes")
    if repeated_ids.isEmpty():
        return exclude_docs(docs, affected_ids)
    row_col = unique_column_name(docs, "row")
    min_row = min_by(struct("*"), coalesce("text", lit(""))).alias(row_col)
    deduplicated = (
        docs.join(repeated_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(min_row)
        .select(f"{row_col}.*")
    )
    return exclude_docs(docs, affected_ids).unionByName(deduplicated)


def build_shingle_bags(texts: Sequence[str], width: int) -> list[ShingleBag]:
    """Return the sorted distinct shingle hashes and their counts for each text."""
    words = hash_words(texts, keep_punctuation=True)
    factors = np.cumprod(np.full(width, GOLDEN_RATIO_64))
    padded = np.append(words.hashes, np.zeros(width, np.uint64))
    shingles = sum(
        padded[offset : offset + len(words.hashes)] * factors[offset]
        for offset in range(width)
    )
    bags = []
    for text_idx, start in enumerate(words.bounds[:-1]):
        word_hashes = words.of(text_idx)
        if len(word_hashes) >= width:
            bags.append(
                np.unique(
                    shingles[start : start + len(word_hashes) - width + 1],
                    return_counts=True,
                )
            )
        else:
            bags.append(
                (
                    (word_hashes * factors[: len(word_hashes)]).sum(keepdims=True),
                    np.ones(1, np.int64),
                )
            )
    return bags


def merge_similar(
    bags: Sequence[ShingleBag], labels: np.ndarray, threshold: float
) -> np.ndarray:
    """Merge the labels of similar bags and return the smallest label in each bag's connected component."""
    sets = _to_weighted_sets(bags)
    # Treating each occurrence of a shingle as a distinct element reduces weighted Jaccard to unweighted Jaccard.
    entry_idx, occurrence = expand_counts(sets.weights)
    _, element_ids, doc_freqs = np.unique(
        sets.elements[entry_idx] + occurrence.astype(np.uint64) * GOLDEN_RATIO_64,
        return_inverse=True,
        return_counts=True,
    )
    bag_ids = sets.owners[entry_idx]
    is_shared = doc_freqs[element_ids] > 1
    sizes = np.bincount(bag_ids)
    n_shared = np.bincount(bag_ids[is_shared], minlength=len(bags))
    shared_elements = np.split(element_ids[is_shared], np.cumsum(n_shared)[:-1])

    def is_similar(
        overlap: np.ndarray, bag_id: int, candidates: np.ndarray
    ) -> np.ndarray:
        return overlap / (sizes[bag_id] + sizes[candidates] - overlap) >= threshold

    labels = labels.copy()
    in_bag = np.zeros(len(doc_freqs), bool)
    # A bag's shared element count bounds any pairwise overlap. Process likely cluster centres first to prune the most.
    eligible = np.flatnonzero(n_shared / sizes >= threshold)
    eligible = eligible[
        np.argsort(-n_shared[eligible] / sizes[eligible], kind="stable")
    ]
    for position, bag_id in enumerate(eligible):
        candidates = eligible[position + 1 :]
        candidates = candidates[labels[candidates] != labels[bag_id]]
        candidates = candidates[
            is_similar(
                np.minimum(n_shared[bag_id], n_shared[candidates]), bag_id, candidates
            )
        ]
        if not len(candidates):
            continue
        in_bag[shared_elements[bag_id]] = True
        hits = in_bag[
            np.concatenate([shared_elements[candidate] for candidate in candidates])
        ]
        in_bag[shared_elements[bag_id]] = False
        overlap = np.add.reduceat(
            hits, np.cumsum(n_shared[candidates]) - n_shared[candidates], dtype=np.int64
        )
        matched_labels = np.append(
            labels[candidates[is_similar(overlap, bag_id, candidates)]], labels[bag_id]
        )
        if len(matched_labels) > 1:
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
    return labels


def _to_weighted_sets(bags: Sequence[ShingleBag]) -> WeightedSets:
    elements, weights = (np.concatenate(arrays) for arrays in zip(*bags, strict=True))
    bag_ids = np.repeat(np.arange(len(bags)), [len(shingles) for shingles, _ in bags])
    return WeightedSets(len(bags), bag_ids, elements, weights)


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's ``bag`` digest, ``weight`` (shingle count) and LSH ``buckets`` (one per band)."""
    bands = similarity.bands
    band_width = similarity.band_width

    def sketch_batches(batches: Batches) -> Batches:
        for batch in batches:
            bags = build_shingle_bags(
                batch["text"].to_pylist(), similarity.shingle_words
            )
            signatures = compute_signatures(
                _to_weighted_sets(bags), bands * band_width, similarity.seed
            )
            buckets = (
                mix64(signatures.view(np.uint64))
                .reshape(-1, band_width)
                .sum(axis=1)
                .view(np.int64)
            )
            columns = {
                "doc_id": batch["doc_id"],
                "bag": [
                    hashlib.blake2b(b"".join(bag), digest_size=16).digest()
                    for bag in bags
                ],
                "weight": [int(counts.sum()) for _, counts in bags],
                "buckets": pa.ListArray.from_arrays(
                    np.arange(len(bags) + 1, dtype=np.int32) * bands, buckets
                ),
            }
            yield pa.record_batch(columns)

    return map_texts(
        docs,
        sketch_batches,
        "doc_id long, bag binary, weight long, buckets array<long>",
    )


def _find_shared_buckets(entries: DataFrame) -> DataFrame:
    """Keep entries whose bucket contains multiple documents, adding the bucket size as ``crowd``."""
    bucket_sizes = (
        entries.groupBy("bucket").agg(count("*").alias("crowd")).filter("crowd > 1")
    )
    return materialize(entries.join(prepare_for_join(bucket_sizes), "bucket"))


def _assign_primary_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Return ``doc_id``, ``weight``, ``anchor`` and ``tile`` for each document that shares a bucket."""
    largest_bucket = F.max(struct("crowd", "bucket"))["bucket"].alias("bucket")
    docs = members.groupBy("doc_id").agg(
        F.max("weight").alias("weight"), F.sum("crowd").alias("reach"), largest_bucket
    )
    docs = materialize(docs)
    scored_members = members.select("doc_id", "bucket").join(
        docs.select("doc_id", "reach"), "doc_id"
    )
    anchors = scored_members.groupBy("bucket").agg(
        F.max(struct("reach", "doc_id"))["doc_id"].alias("anchor")
    )
    anchored_docs = docs.join(prepare_for_join(anchors), "bucket").select(
        "doc_id", "weight", "anchor"
    )
    return materialize(_split_into_tiles(anchored_docs, "anchor", tile_shingles))


def _select_distinct_texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Select the documents matching the distinct ``ids``, dropping duplicate rows to avoid oversized tiles."""
    texts, (row_count,) = materialize_and_measure(
        docs.join(prepare_for_join(ids), "doc_id", "left_semi"), count("*")
    )
    return materialize(texts.distinct()) if row_count > ids.count() else texts


def _split_into_tiles(docs: DataFrame, group_col: str, tile_shingles: int) -> DataFrame:
    """Add a ``tile`` column that hash-partitions each group into tiles of about ``tile_shingles`` shingles."""
    tile_counts = docs.groupBy(group_col).agg(
        ceil(F.sum("weight") / tile_shingles).alias("parts")
    )
    tile = xxhash64(group_col, pmod(xxhash64("doc_id"), col("parts")))
    return (
        docs.join(prepare_for_join(tile_counts), group_col)
        .withColumn("tile", tile)
        .drop("parts")
    )


def _assign_secondary_tiles(
    members: DataFrame,
    labelled: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return (``tile``, ``doc_id``, ``label``) rows co-locating bucket members that differ in both label and tile."""

    def has_multiple_values(column: str) -> Column:
        return F.min(column) != F.max(column)

    def can_match(min_weight: Column) -> Column:
        """Check whether the document could match one with a weight of at least ``min_weight``."""
        max_overlap = col("weight") - col("own_weight")
        return (
            max_overlap / (col("own_weight") + greatest(min_weight, max_overlap))
            >= similarity.threshold
        )

    entries = members.select("bucket", "doc_id").join(labelled, "doc_id")
    mixed_buckets = (
        entries.groupBy("bucket")
        .agg(
            (has_multiple_values("label") & has_multiple_values("tile")).alias("mixed")
        )
        .filter("mixed")
    )
    entries = materialize(
        entries.join(prepare_for_join(mixed_buckets), "bucket", "left_semi")
    )
    unresolved_docs = texts.join(
        prepare_for_join(entries.select("doc_id").distinct()), "doc_id", "left_semi"
    )
    entries = entries.join(
        prepare_for_join(_unique_shingle_weights(unresolved_docs, similarity)),
        "doc_id",
        "left",
    )
    entries = entries.fillna({"own_weight": 0}).filter(can_match(lit(0)))

    label_counts = entries.groupBy("bucket", "label").count()
    dominant_labels = label_counts.groupBy("bucket").agg(
        F.max(struct("count", "label"))["label"].alias("label")
    )
    minority_docs = entries.join(
        prepare_for_join(dominant_labels), ["bucket", "label"], "left_anti"
    )
    target_tiles = entries.groupBy("bucket", col("tile").alias("host")).agg(
        F.min("weight").alias("lightest")
    )
    probes = (
        minority_docs.join(prepare_for_join(target_tiles), "bucket")
        .filter("host != tile")
        .filter(can_match(col("lightest")))
    )
    probes = materialize(probes.select("host", "doc_id", "weight", "label").distinct())
    probe_docs = _split_into_tiles(probes, "host", similarity.tile_shingles)
    target_docs = (
        probe_docs.select("host", "tile")
        .distinct()
        .join(labelled.withColumnRenamed("tile", "host"), "host")
    )
    return probe_docs.unionByName(target_docs).select("tile", "doc_id", "label")


def _unique_shingle_weights(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Sum the weights of shingles unique to each document as ``own_weight``, omitting documents that have none."""

    def explode_shingles(batches: Batches) -> Batches:
        for batch in batches:
            sets = _to_weighted_sets(
                build_shingle_bags(batch["text"].to_pylist(), similarity.shingle_words)
            )
            doc_ids = batch["doc_id"].take(sets.owners)
            yield pa.record_batch(
                {
                    "shingle": sets.elements.view(np.int64),
                    "doc_id": doc_ids,
                    "weight": sets.weights,
                }
            )

    by_shingle = map_texts(
        docs, explode_shingles, "shingle long, doc_id long, weight long"
    ).groupBy("shingle")
    stats = by_shingle.agg(
        count("*").alias("holders"),
        F.min("doc_id").alias("doc_id"),
        F.min("weight").alias("weight"),
    )
    return (
        stats.filter("holders = 1")
        .groupBy("doc_id")
        .agg(F.sum("weight").alias("own_weight"))
    )


def _compare_tiles(
    seats: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Relabel each tile assignment in ``seats`` with the smallest ``label`` connected to it within its tile."""

    def compare_batches(batches: Batches) -> Batches:
        rows = (
            row
            for batch in batches
            for row in zip(
                *(batch[name].to_pylist() for name in ("tile", "doc_id", "label")),
                build_shingle_bags(batch["text"].to_pylist(), similarity.shingle_words),
                strict=True,
            )
        )
        for _, tile_rows in groupby(rows, key=lambda row: row[0]):
            tiles, ids, labels, bags = zip(*tile_rows, strict=True)
            merged_labels = merge_similar(bags, np.array(labels), similarity.threshold)
            yield pa.record_batch(
                {
                    "tile": np.array(tiles),
                    "doc_id": np.array(ids),
                    "label": merged_labels,
                }
            )

    tiled_docs = (
        seats.join(texts, "doc_id").repartition("tile").sortWithinPartitions("tile")
    )
    return map_texts(tiled_docs, compare_batches, "tile long, doc_id long, label long")
