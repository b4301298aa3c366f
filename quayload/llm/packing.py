"""Pack documents into fixed-capacity sequences using minimum bin slack (Gupta and Ho, 1999).

Each bin starts with the longest remaining chunk. Subset-sum dynamic programming on a bitset finds the combination of
other available lengths that minimizes slack, and that pattern is repeated as often as the remaining chunks allow.

Chunks of equal length are interchangeable, so the plan is built from a length histogram, which has at most ``capacity``
entries for any corpus. Packing is therefore global rather than per partition. Spark then ranks the chunks by length
with a range sort and computes each chunk's sequence from its rank.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
)

from quayload.llm.frames import unique_column_name, numbered, stored, select_texts
from quayload.llm.hashing import expand_counts
from quayload.llm.tasks import Batches, map_texts
from quayload.llm.tokens import ID_TYPE, Encoding

_RUN_FIELDS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def tokenize_and_chunk(docs: DataFrame, encoding: Encoding, capacity: int) -> DataFrame:
    """Tokenize ``docs`` and split those longer than ``capacity`` into full chunks and a remainder.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (token ids as little-endian uint32). A null or empty text produces one chunk containing only the end token.
    Duplicate rows and rows with a null id are chunked like any other. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")

    def chunk_batches(batches: Batches) -> Batches:
        for batch in batches:
            ids, token_counts = encoding.encode(batch["text"])
            row_idx, chunk_idx = expand_counts(-(-token_counts // capacity))
            lengths = np.minimum(token_counts[row_idx] - chunk_idx * capacity, capacity)
            offsets = (np.append(0, np.cumsum(lengths)) * ID_TYPE.itemsize).astype(
                np.int32
            )
            columns = {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": chunk_idx * capacity,
                "length": lengths,
                "ids": pa.Array.from_buffers(
                    pa.binary(),
                    len(row_idx),
                    [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
                ),
            }
            yield pa.record_batch(columns)

    return map_texts(
        select_texts(docs),
        chunk_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add contiguous, zero-based ``sequence_id`` and ``offset`` to ``chunks`` (``doc_id``, ``piece``, ``length``).

    Chunks of equal length are assigned in ``doc_id`` and ``piece`` order, and duplicate rows are placed separately.
    Existing columns with the two output names are replaced; all others are preserved. Empty input returns no rows.
    Raises ``ValueError`` if a length is null or outside 1 to ``capacity``, which ``tokenize_and_chunk`` never produces.
    """
    chunks = stored(chunks, "pieces")
    length = col("length")
    histogram = dict(
        chunks.groupBy(when(length.between(1, capacity), length)).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    rank_col = unique_column_name(chunks, "rank")
    run_col = unique_column_name(chunks, "run")
    run_table = np.array(list(_plan_runs(histogram, capacity)), np.int64).reshape(
        -1, len(_RUN_FIELDS)
    )
    runs = chunks.sparkSession.createDataFrame(
        pa.table(list(run_table.T), names=_RUN_FIELDS)
    )
    rank, run = col(rank_col), col(run_col)
    chunks_with_runs = numbered(chunks, ["length", "doc_id", "piece"], rank_col).join(
        broadcast(runs.select(struct("*").alias(run_col))),
        (length == run["length"])
        & (rank >= run["first_rank"])
        & (rank < run["end_rank"]),
    )
    index_in_run = rank - run["first_rank"]
    output_columns = {
        "sequence_id": run["first_sequence"]
        + call_function("div", index_in_run, run["per_sequence"]),
        "offset": run["first_offset"] + index_in_run % run["per_sequence"] * length,
    }
    return chunks_with_runs.withColumns(output_columns).drop(rank_col, run_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the concatenated token ``ids`` and the chunks' ``doc_ids`` and ``offsets`` for each ``sequence_id``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("members"))
    ids = aggregate("members.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        col("members.doc_id").alias("doc_ids"),
        col("members.offset").alias("offsets"),
    )


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield ``(pattern, num_bins)`` pairs covering the histogram. A pattern maps chunk length to count per bin.

    Each pattern at least halves the remaining count of one length, so there are only a few per distinct length.
    """
    remaining = dict(histogram)
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = Counter({longest: 1}) + _find_min_slack_combination(
            lengths, remaining, capacity - longest
        )
        remaining[longest] += 1
        num_bins = min(
            remaining[length] // per_bin for length, per_bin in pattern.items()
        )
        for length, per_bin in pattern.items():
            remaining[length] -= num_bins * per_bin
            if not remaining[length]:
                lengths.remove(length)
        yield pattern, num_bins


def _find_min_slack_combination(
    lengths: Sequence[int], remaining: Mapping[int, int], free_space: int
) -> Counter[int]:
    """Select the chunks that best fill ``free_space``, preferring long ones to save short ones for later gaps."""
    mask = (2 << free_space) - 1
    reachable = 1
    steps = []
    for length in reversed(lengths[: bisect_right(lengths, free_space)]):
        for _ in range(min(remaining[length], free_space // length)):
            extended = (reachable | reachable << length) & mask
            if extended == reachable:
                break
            steps.append((length, reachable))
            reachable = extended
        if reachable >> free_space:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, reachable_before in reversed(steps):
        if not reachable_before >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def _plan_runs(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield a ``_RUN_FIELDS`` tuple for each length in each pattern, mapping a rank range to sequences and offsets."""
    lengths = sorted(histogram)
    next_rank = dict(
        zip(
            lengths,
            accumulate((histogram[length] for length in lengths), initial=0),
            strict=False,
        )
    )
    sequence_id = 0
    for pattern, num_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, per_bin in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + num_bins * per_bin, sequence_id, per_bin, offset
            next_rank[length] += num_bins * per_bin
            offset += length * per_bin
        sequence_id += num_bins
