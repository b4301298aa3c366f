"""Split text files into numbered, byte-exact records without requiring one task to read an entire file.

Spark reads a CSV file with quoted line breaks in a single task. This module reads each block of a file independently.
A first pass aggregates each block into a summary row, which determines its first line number and record boundaries.
A second pass joins the lines to those summaries map-side, so only the lines of multiline records are shuffled.

A quote opens a quoted field only at the start of the field. If it is never closed, or its closing quote is not followed
by a comma or the end of the line, no lines are merged: that line is a malformed record and later lines are unaffected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_repeat,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    element_at,
    flatten,
    get,
    last,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    rpad,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from quayload.functions.csv_text import QUOTED_TEXT
from quayload.functions.values import evaluate_once
from quayload.operators.skew import join_adaptive, json_size
from quayload.session import materialize_and_measure

# A block is up to 2 ** 14 consecutive lines within one input split. Small blocks distribute evenly across tasks.
BLOCK_LINE_BITS = 14

_BLOCK = ["file_id", "_split", "_run"]
_SPLIT_SETTING = "spark.sql.files.minPartitionNum"

_LEAVES_OPEN = rf'(?:(?:"{QUOTED_TEXT}"|[^",][^,]*+)?+,)*+"{QUOTED_TEXT}\z'
_OPENS = rf"\A﻿?+{_LEAVES_OPEN}"
_CONTINUES = rf'\A{QUOTED_TEXT}(?:\z|",{_LEAVES_OPEN})'
_CLOSES = rf'\A{QUOTED_TEXT}"(?:,|\r?\z)'

# A block is encoded as one quote-state marker per line. A line that starts inside a quoted field continues it (. o),
# closes it (c x) or has invalid quoting (b n). If the line starts a record instead, only the second marker of each pair
# means that it leaves a quoted field open.
_STRETCH = r"[oxn][.o]*+[cx]?|[^oxn]++"
_ALONE = -1


def upload_id(
    uri: str = "_metadata.file_path",
    modified: str = "_metadata.file_modification_time",
    size: str = "_metadata.file_size",
) -> Column:
    """Return a file ID that changes on re-upload. Defaults to the ``_metadata`` columns available on any file scan."""
    return xxhash64(uri, modified, size)


def read_json_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return ``(file_id, record_no, payload)`` for each line, numbered from 1."""
    lines = _read_lines(spark, paths)
    blocks, (size,) = materialize_and_measure(
        _aggregate_blocks(lines), F.sum(json_size())
    )
    return _lines_to_records(
        join_adaptive(lines, blocks, _BLOCK, size=size or 0), _line_no() + 1
    )


def read_csv_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return ``(file_id, record_no, payload)`` for each record, numbered by its first line (0 for the header)."""
    lines = _read_lines(spark, paths)
    marker = when(
        col("value").contains('"'),
        struct("_position", _quote_state_marker(col("value")).alias("letter")),
    )
    blocks = _with_record_starts(
        _aggregate_blocks(lines, sort_array(collect_list(marker)).alias("_marks"))
    )
    blocks, (size, multiline_block_count) = materialize_and_measure(
        blocks, F.sum(json_size()), count("_lines_back")
    )
    block_lines = join_adaptive(lines, blocks, _BLOCK, size=size or 0)
    if not multiline_block_count:
        return _lines_to_records(block_lines, _line_no())

    index = (col("_position") - col("_first")).cast("int")
    offset_in_record = coalesce(get("_lines_back", index), lit(_ALONE))
    first_line = when(offset_in_record > index, col("_open_record")).otherwise(
        _line_no() - offset_in_record
    )
    sorted_lines = sort_array(collect_list(struct(_line_no(), "value")))
    multiline_records = (
        block_lines.filter(offset_in_record != _ALONE)
        .groupBy("file_id", first_line.alias("_first_line"))
        .agg(array_join(sorted_lines["value"], "\n").alias("value"))
    )
    single_line_records = _lines_to_records(
        block_lines.filter(offset_in_record == _ALONE), _line_no()
    )
    return single_line_records.union(
        _lines_to_records(multiline_records, col("_first_line"))
    )


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read text lines with their block keys.

    ``_position`` is the line's index within its task, so every scan must partition the files identically.
    """
    # Pin this setting, or the input splits would depend on the cluster's current core count.
    if spark.conf.get(_SPLIT_SETTING, None) is None:
        spark.conf.set(_SPLIT_SETTING, spark.sparkContext.defaultParallelism)
    lines = spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True).select(
        upload_id().alias("file_id"),
        col("_metadata.file_block_start").alias("_split"),
        monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_position"),
        "value",
    )
    return lines.withColumn("_run", shiftright("_position", BLOCK_LINE_BITS))


def _aggregate_blocks(lines: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute each block's line count (``_lines``), first position (``_first``) and file line offset (``_offset``)."""
    blocks = lines.groupBy(*_BLOCK).agg(
        count("*").alias("_lines"), F.min("_position").alias("_first"), *aggregates
    )
    return blocks.withColumn(
        "_offset", coalesce(_over_other_blocks(F.sum("_lines")), lit(0))
    )


def _line_no() -> Column:
    return col("_offset") + col("_position") - col("_first")


def _quote_state_marker(line: Column) -> Column:
    marker_pair = (
        when(line.rlike(_CONTINUES), ".o")
        .when(line.rlike(_CLOSES), "cx")
        .otherwise("bn")
    )
    return substring(marker_pair, line.rlike(_OPENS).cast("int") + 1, 1)


def _with_record_starts(blocks: DataFrame) -> DataFrame:
    """Replace ``_marks`` with ``_lines_back``, an array of each line's offset from the start of its record.

    The array is null if the block has only single-line records. For a record that starts in an earlier block,
    ``_open_record`` holds its first line number.
    """

    def pad_marker(marker: Column, index: Column) -> Column:
        gap_start = coalesce(get("_marks", index - 1)["_position"] + 1, "_first")
        return lpad(
            marker["letter"], (marker["_position"] - gap_start + 1).cast("int"), "."
        )

    def split_segments(*markers: Column | str) -> Column:
        return regexp_extract_all(concat(*markers), lit(_STRETCH), 0)

    def count_open_lines(prefix: str) -> Column:
        return F.length(
            regexp_extract(
                element_at(split_segments(lit(prefix), "_letters"), -1),
                r"\A[oxn][.o]*+\z",
                0,
            )
        )

    # A block either ends in a fixed quote state regardless of its initial state, or propagates that initial state,
    # possibly inverted.
    ends_open = col("_open_if_closed") > 0
    inverts_state = (col("_open_if_closed") > 0) & (col("_open_if_open") == 0)
    fixed_state = when(
        ends_open == (col("_open_if_open") > 0), ends_open.cast("int") + col("_flips")
    )
    begins_open = (
        coalesce(_over_other_blocks(last(fixed_state, True)), lit(0)) + col("_flips")
    ) % 2 == 1

    open_line_count = when(col("_begins_open"), col("_open_if_open")).otherwise(
        col("_open_if_closed")
    )
    open_record_start = when(
        open_line_count.between(1, col("_lines")),
        col("_offset") + col("_lines") - open_line_count,
    )
    next_terminator = _over_other_blocks(
        last(regexp_substr("_letters", lit("[^.o]")), True), later=True
    )
    segments = split_segments(
        when(col("_begins_open"), "o").otherwise("."), "_letters", "_next_ending"
    )

    def to_line_offsets(segment: Column) -> Column:
        length = F.length(segment)
        return when(
            segment.rlike(r"\A[oxn].*[cx]\z"), sequence(lit(0), length - 1)
        ).otherwise(array_repeat(lit(_ALONE), length))

    line_count = col("_lines").cast("int")
    return (
        blocks.withColumn(
            "_letters",
            rpad(array_join(transform("_marks", pad_marker), ""), line_count, "."),
        )
        .withColumns(
            {
                "_open_if_closed": count_open_lines("."),
                "_open_if_open": count_open_lines("o"),
            }
        )
        .withColumn("_flips", _over_other_blocks(count_if(inverts_state)))
        .withColumns(
            {
                "_begins_open": begins_open,
                "_next_ending": coalesce(next_terminator, lit("")),
            }
        )
        .withColumn("_open_record", _over_other_blocks(F.max(open_record_start)))
        .withColumn(
            "_lines_back",
            evaluate_once(
                F.slice(flatten(transform(segments, to_line_offsets)), 2, line_count)
            ),
        )
        .withColumn(
            "_lines_back", when(array_max("_lines_back") != _ALONE, col("_lines_back"))
        )
        .select(*_BLOCK, "_first", "_offset", "_open_record", "_lines_back")
    )


def _over_other_blocks(aggregate: Column, later: bool = False) -> Column:
    """Apply a window aggregate over a file's preceding blocks (following blocks if ``later``), nearest block last."""
    order = [desc(name) if later else asc(name) for name in ("_split", "_run")]
    return aggregate.over(
        Window.partitionBy("file_id")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _lines_to_records(lines: DataFrame, record_no: Column) -> DataFrame:
    raw_bytes = col("value").cast("binary")
    payload = when(
        col("value").endswith("\r"), substring(raw_bytes, 1, F.length(raw_bytes) - 1)
    ).otherwise(raw_bytes)
    return lines.select(
        "file_id", record_no.alias("record_no"), payload.alias("payload")
    )
