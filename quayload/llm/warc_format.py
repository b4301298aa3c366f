"""Serialize and parse WARC/1.1 records, and read the frames of a ``.warc.zst`` file.

A file may start with a skippable frame containing an optionally compressed Zstandard dictionary. Each record is stored
in its own frame, which allows random access by offset.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

DICTIONARY_MAGIC = 0x184D2A5D
VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

# Records that decompress beyond this size are reported as errors so they cannot exhaust a task's memory.
MAX_RECORD_BYTES = 1 << 30

_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 12


class WarcError(ValueError):
    """Raised when a frame or record is malformed."""


class Frame(NamedTuple):
    """A byte range of a file, with either its decompressed content or the decoding error."""

    offset: int
    length: int
    content: bytes | None
    error: str | None = None


class Record(NamedTuple):
    """A validated record: header fields keyed by lowercase name, and the block with any HTTP headers removed."""

    fields: dict[str, str]
    payload: bytes


def labelled_digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def render_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting ``None`` fields and adding the block's digest and length."""
    fields = {
        **fields,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        VERSIONS[-1],
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(content: bytes) -> Record:
    """Parse a single record. Raises ``WarcError`` if its version, mandatory fields, length or digests are invalid."""
    header, _, body = content.partition(_BLANK_LINE)
    version, *lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    if version not in VERSIONS:
        raise WarcError(f"unknown version {version[:20]!r}")
    if not all(":" in line for line in lines):
        raise WarcError("a header line has no colon")
    fields = {
        name.strip().lower(): value.strip()
        for name, value in (line.split(":", 1) for line in lines)
    }
    if missing := [name for name in MANDATORY_FIELDS if not fields.get(name)]:
        raise WarcError(f"missing {', '.join(missing)}")
    if not body.endswith(_BLANK_LINE):
        raise WarcError("the record does not end in two line breaks")
    block = body.removesuffix(_BLANK_LINE)
    if fields["content-length"].lstrip("0") != str(len(block)).lstrip("0"):
        raise WarcError(
            f"content-length is {fields['content-length'][:20]}, but the block has {len(block)} bytes"
        )

    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _check_digest(fields, "warc-block-digest", block)
    # Revisit, truncated and segmented records lack the full payload, so their payload digest cannot be verified.
    if (
        fields["warc-type"] != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & fields.keys()
    ):
        _check_digest(fields, "warc-payload-digest", payload)
    return Record(fields, payload)


def dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    content = zstandard.compress(dictionary.as_bytes())
    return struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content


def read_frames(stream: BinaryIO) -> Iterator[Frame]:
    """Yield the record frames of a seekable stream, resuming at the next frame after corrupt data."""
    file_size = stream.seek(0, 2)
    offset = 0
    decompressor = zstandard.ZstdDecompressor()
    while offset < file_size:
        stream.seek(offset)
        magic, skip_length = struct.unpack("<II", stream.read(8).ljust(8, b"\0"))
        end = (
            offset + 8 + skip_length
            if magic in _SKIPPABLE_MAGICS and offset + 8 + skip_length <= file_size
            else None
        )
        try:
            if end is None:
                stream.seek(offset)
                content, end = _decompress_frame(stream, decompressor)
                yield Frame(offset, end - offset, content)
            elif magic == DICTIONARY_MAGIC:
                decompressor = zstandard.ZstdDecompressor(
                    _load_dictionary(stream, skip_length)
                )
        except (zstandard.ZstdError, WarcError) as error:
            end = end or _find_next_frame(stream, offset + 1, file_size)
            yield Frame(offset, end - offset, None, str(error))
        offset = end


def _check_digest(fields: Mapping[str, str], field_name: str, content: bytes) -> None:
    algorithm, _, expected = fields.get(field_name, "").lower().partition(":")
    if algorithm in DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise WarcError(f"{field_name} does not match")


def _load_dictionary(stream: BinaryIO, length: int) -> zstandard.ZstdCompressionDict:
    content = stream.read(length)
    if content.startswith(zstandard.FRAME_HEADER):
        stream.seek(-length, 1)
        content, _ = _decompress_frame(stream, zstandard.ZstdDecompressor())
    return zstandard.ZstdCompressionDict(content)


def _decompress_frame(
    stream: BinaryIO, decompressor: zstandard.ZstdDecompressor
) -> tuple[bytes, int]:
    """Decompress the frame at the current stream position and return its content and end offset."""
    decoder = decompressor.decompressobj()
    content = bytearray()
    while not decoder.eof:
        if not (chunk := stream.read(_READ_BYTES)):
            raise WarcError("the frame is cut off")
        content += decoder.decompress(chunk)
        if len(content) > MAX_RECORD_BYTES:
            raise WarcError(f"the record exceeds {MAX_RECORD_BYTES} bytes")
    return bytes(content), stream.tell() - len(decoder.unused_data)


def _find_next_frame(stream: BinaryIO, start: int, file_size: int) -> int:
    for offset in range(start, file_size, _READ_BYTES):
        stream.seek(offset)
        header_index = stream.read(_READ_BYTES + len(zstandard.FRAME_HEADER)).find(
            zstandard.FRAME_HEADER
        )
        if header_index >= 0:
            return offset + header_index
    return file_size
