"""Read and write Zstandard-compressed WARC archives of web pages.

Tasks stream the archives through ``pyarrow.fs``, so the folder must be accessible to it from every executor. A retried
task writes new files, and the manifest that Spark commits lists only the files from successful attempts.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)

from quayload.llm import warc_format
from quayload.llm.frames import prepare_for_join
from quayload.llm.tasks import Batches, map_batches, map_texts
from quayload.session import materialize
from quayload.sources.folders import qualify_path

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "WARC-Page-ID"

_MANIFEST_SCHEMA = "path string, records long, bytes long"
_RECORDS_SCHEMA = "path string, offset long, length long, fields map<string, string>, payload binary, error string"
_RECORDS_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_DICTIONARY_BYTES = 32 << 10
_DICTIONARY_SAMPLE_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 256 << 20,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder and return its manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets a response record
    and the others get revisit records that refer to it. Null html becomes an empty payload, a null url becomes
    ``about:blank``, and long pages are not truncated. A page with a null id is always a response, and duplicate rows
    are all written. Other columns are ignored, and empty input produces no archives.
    """
    spark, folder = pages.sparkSession, qualify_path(pages.sparkSession, folder)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Batches) -> Batches:
        records = (
            _render_page(page, warc_date)
            for batch in batches
            for page in batch.to_pylist()
        )
        for first_record in records:
            path = f"{folder}/archives/{uuid.uuid4().hex}.warc.zst"
            count, size = _write_archive(
                path, chain([first_record], records), archive_bytes
            )
            yield pa.record_batch({"path": [path], "records": [count], "bytes": [size]})

    map_texts(
        _with_revisits(pages, min_revisit_bytes), write_partition, _MANIFEST_SCHEMA
    ).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``path``, ``records`` and ``bytes`` for each archive that ``write_archives`` wrote to ``folder``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_archives(files: DataFrame) -> DataFrame:
    """Read archives into one row per frame: ``path``, ``offset``, ``length``, ``fields``, ``payload``, ``error``.

    Archives are streamed from ``path`` unless ``files`` has a ``content`` column, e.g. from the ``binaryFile`` source.
    ``fields`` maps lowercase header names to their values. A corrupt frame or invalid record produces a row with only
    its location and ``error``, and subsequent records are still read. An empty archive produces no rows.
    """

    def read_partition(batches: Batches) -> Batches:
        for file in chain.from_iterable(batch.to_pylist() for batch in batches):
            with (
                io.BytesIO(file["content"])
                if "content" in file
                else _open(file["path"])
            ) as stream:
                yield from _batch_rows(_read_records(file["path"], stream))

    if "content" in files.columns:
        return map_batches(
            files.select("path", "content"), read_partition, _RECORDS_SCHEMA
        )
    paths = files.select("path").dropna()
    # Each row represents a whole archive, so repartition explicitly instead of letting row size determine parallelism.
    num_partitions = min(
        paths.count(), 16 * files.sparkSession.sparkContext.defaultParallelism
    )
    return map_batches(
        paths.repartition(max(num_partitions, 1)), read_partition, _RECORDS_SCHEMA
    )


def describe_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` for each record.

    For a revisit, the payload size and SHA-256 come from the referenced response, and ``refers_to`` is that response's
    page id. All three are null if the response is not in ``records``. Corrupt records keep their ``error``.
    """
    fields = col("fields")
    stored_payload = when(fields["warc-type"] != "revisit", col("payload"))
    index = materialize(
        records.select(
            fields[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
            fields["warc-type"].alias("record_type"),
            fields["warc-record-id"].alias("record_id"),
            fields["warc-refers-to"].alias("original_id"),
            length(stored_payload).cast("long").alias("bytes"),
            sha2(stored_payload, 256).alias("digest"),
            "error",
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = index.filter(~is_revisit)
    originals = non_revisits.groupBy(col("record_id").alias("original_id")).agg(
        F.min(struct(col("page_id").alias("refers_to"), "bytes", "digest")).alias(
            "original"
        )
    )
    revisits = index.filter(is_revisit).join(
        materialize(originals), "original_id", "left"
    )
    resolved = non_revisits.unionByName(
        revisits.select("page_id", "record_type", "error", "original.*"), True
    )
    payload_cols = [
        col("bytes").alias("payload_bytes"),
        col("digest").alias("payload_digest"),
    ]
    return resolved.select(
        "page_id", *payload_cols, "record_type", "refers_to", "error"
    )


def _with_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``page_id``, ``url``, ``text``, ``digest`` and, for revisits, the ``original`` page id.

    Payloads are compared by digest. The join back to the pages includes ``page_id`` in its key, so heavily duplicated
    payloads do not cause skew.
    """
    html = make_valid_utf8(coalesce("html", lit("")))
    pages = pages.select(
        col("page_id").cast("long").alias("page_id"), "url", html.alias("text")
    )
    pages = pages.withColumn("digest", unhex(sha2("text", 256)))
    candidates = materialize(
        pages.filter(octet_length("text") >= min_bytes).select("page_id", "digest")
    )
    originals = candidates.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.count("*").alias("copies")
    )
    revisits = candidates.join(
        prepare_for_join(originals.filter("copies > 1")), "digest"
    ).filter("page_id > original")
    return pages.join(
        prepare_for_join(revisits.drop("copies").distinct()),
        ["page_id", "digest"],
        "left",
    )


def _render_page(page: dict, warc_date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"

    payload = page["text"].encode()
    digest = page["digest"].hex()
    is_revisit = page["original"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=_URI_CHARACTERS),
        PAGE_ID_FIELD: page["page_id"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(page["original"]),
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return warc_format.render_record(
        fields, http_header.encode() + (b"" if is_revisit else payload)
    )


def _write_archive(
    path: str, records: Iterator[bytes], target_bytes: int
) -> tuple[int, int]:
    """Write records until the archive reaches ``target_bytes``, and return the record count and bytes written.

    The compression dictionary is trained on the first records.
    """
    sample, sample_bytes = [], 0
    while sample_bytes < min(_DICTIONARY_SAMPLE_BYTES, max(target_bytes, 1)) and (
        record := next(records, None)
    ):
        sample.append(record)
        sample_bytes += len(record)
    dictionary = _train_dictionary(sample)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    file_system, file_path = _resolve_path(path)
    file_system.create_dir(file_path.rpartition("/")[0])
    with file_system.open_output_stream(
        file_path, compression=None, buffer_size=_BATCH_BYTES
    ) as stream:
        count, size = 0, (
            stream.write(warc_format.dictionary_frame(dictionary)) if dictionary else 0
        )
        for record in chain(sample, records):
            count, size = count + 1, size + stream.write(compressor.compress(record))
            if size >= target_bytes and count >= len(sample):
                break
    return count, size


def _train_dictionary(sample: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a Zstandard dictionary, or return ``None`` if the sample has too few records."""
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, sample, k=256, d=8, steps=1
        )
    except zstandard.ZstdError:
        return None


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    # Spark paths lack the percent-encoding that a URI requires.
    return FileSystem.from_uri(quote(path, safe="/:@") if ":/" in path else path)


def _open(path: str) -> BinaryIO:
    file_system, file_path = _resolve_path(path)
    return io.BufferedReader(file_system.open_input_file(file_path), _BATCH_BYTES)


def _read_records(path: str, stream: BinaryIO) -> Iterator[dict]:
    for frame in warc_format.read_frames(stream):
        row = {
            "path": path,
            "offset": frame.offset,
            "length": frame.length,
            "error": frame.error,
        }
        try:
            yield (
                row
                if frame.error
                else row | warc_format.parse_record(frame.content)._asdict()
            )
        except warc_format.WarcError as error:
            yield row | {"error": str(error)}


def _batch_rows(rows: Iterator[dict]) -> Batches:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 1024 + len(row.get("payload", b""))
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORDS_ARROW_SCHEMA)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _RECORDS_ARROW_SCHEMA)
