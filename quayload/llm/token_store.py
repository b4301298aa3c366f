"""Parquet storage for token ids, optimized for single-document lookups and metadata-only scans.

``tokens/`` has one row per document, with the token ids in a list column. Rows are globally sorted by ascending
``doc_id`` when the files are read in name order. Row groups and pages are small and sorted, so their statistics and the
page index prune a ``doc_id`` filter to a few pages, and column pruning skips the token ids when a query does not use
them. ``parts/`` stores each file's global token offset, which is only known after all files are written.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, least, lit, xxhash64

from quayload.llm.frames import range_partition, select_texts
from quayload.llm.tasks import Batches, map_batches, map_texts
from quayload.llm.tokens import ID_TYPE, Encoding

_TOKENS_SCHEMA = (
    "doc_id long, part int, start_in_part long, n_tokens long, token_ids array<int>"
)
_PARTS_SCHEMA = "part int, part_start long, part_tokens long"


@dataclass(frozen=True)
class Layout:
    """Parquet row group, page and encoding settings.

    Use ``dictionary`` encoding for vocabulary ids and ``delta`` when consecutive ids are close in value. The metadata
    columns are ascending and always delta-encoded.
    """

    id_encoding: str = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256

    def options(self) -> dict[str, str | int | bool]:
        if self.id_encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown id encoding {self.id_encoding!r}")
        return {
            "compression": "zstd",
            "parquet.compression.codec.zstd.level": 1,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.id_encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 8,
        }


@dataclass(frozen=True)
class TokenStore:
    """A folder of tokenized documents."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        encoding: Encoding,
        layout: Layout | None = None,
    ) -> TokenStore:
        """Tokenize ``docs`` into a new folder. The texts are shuffled once, to range-partition them by ``doc_id``.

        Null or empty texts are stored as just the EOS token, and long texts are not truncated. Null ids sort first.
        Rows with duplicate ids are all kept, ordered by text hash, and may span any number of files. Other columns are
        ignored. An empty corpus produces an empty store.
        """

        def tokenize(batches: Batches) -> Batches:
            partition_id = TaskContext.get().partitionId()
            tokens_written = 0
            for batch in batches:
                ids, counts = encoding.encode(batch["text"])
                offsets = np.append(0, np.cumsum(counts))
                columns = {
                    "doc_id": batch["doc_id"],
                    "part": np.full(len(batch), partition_id, np.int32),
                    "start_in_part": tokens_written + offsets[:-1],
                    "n_tokens": counts,
                    "token_ids": pa.ListArray.from_arrays(
                        offsets.astype(np.int32), ids.astype(np.int32)
                    ),
                }
                yield pa.record_batch(columns)
                tokens_written += len(ids)

        tokens = map_texts(
            range_partition(select_texts(docs), ["doc_id", xxhash64("text")]),
            tokenize,
            _TOKENS_SCHEMA,
        )
        tokens.write.options(**(layout or Layout()).options()).parquet(
            f"{folder}/tokens"
        )

        store = cls(docs.sparkSession, folder)
        parts = (
            store._tokens().groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
        )
        part_start = F.sum("part_tokens").over(Window.orderBy("part")) - col(
            "part_tokens"
        )
        parts.select(
            "part", part_start.alias("part_start"), "part_tokens"
        ).write.parquet(f"{folder}/parts")
        return store

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``."""
        return self._placed(self._tokens())

    def metadata(self) -> DataFrame:
        """Return ``documents`` without ``token_ids``, so that column's pages are never read."""
        return self.documents().drop("token_ids")

    def span(self, start: int, stop: int) -> DataFrame:
        """Return ``documents`` sliced to the global token range ``[start, stop)``, skipping files outside it."""
        part_end = col("part_start") + col("part_tokens")
        overlapping_parts = self._parts().filter(
            (col("part_start") < stop) & (part_end > start)
        )
        first_part, last_part = overlapping_parts.agg(
            F.min("part"), F.max("part")
        ).first()
        docs = self._placed(
            self._tokens().filter(col("part").between(first_part, last_part))
        )
        slice_start = greatest("start", lit(start))
        length = least(col("start") + col("n_tokens"), lit(stop)) - slice_start
        ids = F.slice(
            "token_ids",
            (slice_start - col("start") + 1).cast("int"),
            length.cast("int"),
        )
        return docs.filter(length > 0).withColumns(
            {"start": slice_start, "n_tokens": length, "token_ids": ids}
        )

    def checksums(self) -> DataFrame:
        """Return ``metadata`` plus ``ids_crc32``, the CRC-32 of each document's token ids as little-endian uint32."""

        def compute_checksums(batches: Batches) -> Batches:
            for batch in batches:
                crcs = pa.array(_crc32_of_lists(batch["token_ids"]), pa.int64())
                yield batch.drop_columns(["token_ids"]).append_column("ids_crc32", crcs)

        return map_batches(
            self.documents(),
            compute_checksums,
            "doc_id long, start long, n_tokens long, ids_crc32 long",
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(_TOKENS_SCHEMA).parquet(f"{self.folder}/tokens")

    def _parts(self) -> DataFrame:
        return self.spark.read.schema(_PARTS_SCHEMA).parquet(f"{self.folder}/parts")

    def _placed(self, tokens: DataFrame) -> DataFrame:
        # Safe to broadcast: the parts table has one row per write task, regardless of the document count.
        joined = tokens.join(broadcast(self._parts()), "part")
        start = col("part_start") + col("start_in_part")
        return joined.select("doc_id", start.alias("start"), "n_tokens", "token_ids")


def _crc32_of_lists(lists: pa.ListArray) -> Iterator[int]:
    ids = lists.values.to_numpy()
    return (
        zlib.crc32(ids[start:end].astype(ID_TYPE))
        for start, end in pairwise(lists.offsets.to_pylist())
    )
