"""The `.warc.zst` binary format: a dictionary in a skippable frame, then one frame per record.

Records are compressed independently, so corruption is isolated to a single record, a task needs
only one record in memory at a time, and multiple tasks can read an archive in parallel.
"""

import base64
import hashlib
import math
import re
import struct
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO

import zstandard

# Zstandard magic numbers. WARC reserves one skippable-frame magic number for dictionaries.
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
_SKIPPABLE_MAGIC = re.compile(rb"[\x50-\x5f]\x2a\x4d\x18")

# Required header fields and the patterns their values must match.
_REQUIRED_FIELDS = {
    "warc-type": re.compile(r"[\w-]+"),
    "warc-record-id": re.compile(r"<\S+:\S+>"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T[\d:.]+(Z|[+-]\d\d:\d\d))?)?)?"),
    "content-length": re.compile(r"[0-9]{1,18}"),
}
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_TYPES_WITH_TARGET = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

_FIELD = re.compile(r"([!-9;-~]+):(.*)")
_LINE_FOLD = re.compile(r"\r\n[ \t]+")
_BLANK_LINE = b"\r\n\r\n"
_RUN_LENGTH_BLOCK = 1
_SKIPPABLE_HEADER_BYTES = 8
_SEARCH_BYTES = 1 << 16


class WarcFormatError(Exception):
    """Raised when a frame or the record it contains is invalid."""


def format_sha1_digest(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def build_dictionary_frame(dictionary: bytes) -> bytes:
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return DICTIONARY_MAGIC + struct.pack("<I", len(compressed)) + compressed


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting None `fields` and adding the digest and length of `block`."""
    digest = format_sha1_digest(hashlib.sha1(block).digest())
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join([_VERSIONS[-1], *lines]).encode()
        + _BLANK_LINE
        + block
        + _BLANK_LINE
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse exactly one record into its header fields, keyed by lowercase name, and payload."""
    header, separator, body = record.partition(_BLANK_LINE)
    version, *lines = _LINE_FOLD.sub(" ", header.decode(errors="replace")).split("\r\n")
    matches = [_FIELD.fullmatch(line) for line in lines]
    if not separator or version not in _VERSIONS or not all(matches):
        raise WarcFormatError("bad_header")
    fields: dict[str, str] = {}
    for name, value in ((match[1].lower(), match[2].strip(" \t")) for match in matches):
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if not all(
        regex.fullmatch(fields.get(name, ""))
        for name, regex in _REQUIRED_FIELDS.items()
    ):
        raise WarcFormatError("bad_header")
    if fields["warc-type"] in _TYPES_WITH_TARGET and not fields.get("warc-target-uri"):
        raise WarcFormatError("bad_header")

    length = int(fields["content-length"])
    if body[length:] != _BLANK_LINE:
        raise WarcFormatError("bad_length")
    payload = block = body[:length]
    if fields.get("content-type", "").lower().startswith("application/http"):
        payload = block.partition(_BLANK_LINE)[2]
    _check_digest(fields.get("warc-block-digest", ""), block)
    is_partial = "warc-truncated" in fields or "warc-segment-number" in fields
    if fields["warc-type"] != "revisit" and not is_partial:
        _check_digest(fields.get("warc-payload-digest", ""), payload)
    return fields, payload


def read_archive(
    stream: BinaryIO, max_record_bytes: int, start: int = 0, end: float = math.inf
) -> Iterator[dict]:
    """Yield each record's `offset` and `frame_bytes`, with `fields` and `payload` or a `fault`.

    If a frame cannot be decoded, reading resumes at the next frame found.

    The byte offsets `start` and `end` both advance to the next safe split point between records,
    so consecutive ranges yield every record and every fault exactly once.
    """
    decoder = initial_decoder = _load_leading_dictionary(stream, max_record_bytes)

    def is_at_split_point() -> bool:
        return _is_safe_split_point(stream, initial_decoder, max_record_bytes)

    stream.seek(start)
    while start and not is_at_split_point():
        _seek_frame(stream, stream.tell() + 1, end)
        if stream.tell() >= end:
            return
    while (stream.tell() < end or not is_at_split_point()) and (
        magic := stream.read(4)
    ):
        offset = stream.tell() - len(magic)
        try:
            if magic == DICTIONARY_MAGIC:
                decoder = _load_dictionary(stream, max_record_bytes)
                continue
            if _SKIPPABLE_MAGIC.fullmatch(magic):
                _read_skippable_frame(stream, max_record_bytes)
                continue
            frame = _read_frame(magic, stream, max_record_bytes)
            fields, payload = parse_record(
                _decompress_frame(frame, decoder, max_record_bytes)
            )
            result = {"fields": fields, "payload": payload}
        except (WarcFormatError, zstandard.ZstdError) as exc:
            result = {
                "fault": str(exc) if isinstance(exc, WarcFormatError) else "bad_frame"
            }
            if result["fault"] in ("bad_frame", "too_large"):
                _seek_frame(stream, offset + 1)
            elif result["fault"] == "bad_dictionary":
                _seek_frame(stream, offset + _SKIPPABLE_HEADER_BYTES + 1)
        yield {"offset": offset, "frame_bytes": stream.tell() - offset, **result}


def _check_digest(digest_header: str, data: bytes) -> None:
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, data).digest()
        base32_digest = base64.b32encode(digest).decode().lower()
        if expected.rstrip("=") not in (digest.hex(), base32_digest.rstrip("=")):
            raise WarcFormatError("bad_digest")


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise WarcFormatError("bad_frame")
    return data


def _read_skippable_frame(stream: BinaryIO, max_bytes: int) -> bytes:
    [size] = struct.unpack("<I", _read_exactly(stream, 4))
    if size > max_bytes:
        raise WarcFormatError("too_large")
    return _read_exactly(stream, size)


def _load_dictionary(stream: BinaryIO, max_bytes: int) -> zstandard.ZstdDecompressor:
    """Return a decoder using the current frame's dictionary, which may itself be compressed."""
    try:
        content = _read_skippable_frame(stream, max_bytes)
        if content.startswith(FRAME_MAGIC):
            content = _decompress_frame(
                content, zstandard.ZstdDecompressor(), max_bytes
            )
        return zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(content)
        )
    except (WarcFormatError, zstandard.ZstdError) as exc:
        raise WarcFormatError("bad_dictionary") from exc


def _load_leading_dictionary(
    stream: BinaryIO, max_bytes: int
) -> zstandard.ZstdDecompressor:
    """Return a decoder, using the archive's leading dictionary if it is present and valid."""
    stream.seek(0)
    with suppress(WarcFormatError):
        if stream.read(4) == DICTIONARY_MAGIC:
            return _load_dictionary(stream, max_bytes)
    return zstandard.ZstdDecompressor()


def _is_safe_split_point(
    stream: BinaryIO, decoder: zstandard.ZstdDecompressor, max_bytes: int
) -> bool:
    """Check whether contiguous record frames run from here to EOF or past the maximum block size.

    One valid frame is not enough, since a payload may itself be an archive stored verbatim. In that
    case, the enclosing frame interrupts the nested frames with a header after every block.
    """
    start_offset = stream.tell()
    try:
        while magic := stream.read(4):
            if stream.tell() - start_offset > zstandard.BLOCKSIZE_MAX:
                return magic == FRAME_MAGIC
            if not _decompress_frame(
                _read_frame(magic, stream, max_bytes), decoder, max_bytes
            ).startswith(b"WARC/"):
                return False
        return True
    except (WarcFormatError, zstandard.ZstdError):
        return False
    finally:
        stream.seek(start_offset)


def _read_frame(magic: bytes, stream: BinaryIO, max_bytes: int) -> bytes:
    """Read the frame that began with `magic`, parsing its block headers to find the end."""
    if magic != FRAME_MAGIC:
        raise WarcFormatError("bad_frame")
    frame = bytearray(magic + _read_exactly(stream, 1))
    frame += _read_exactly(stream, zstandard.frame_header_size(frame) - len(frame))
    checksum_bytes = 4 * zstandard.get_frame_parameters(frame).has_checksum
    is_last = False
    while not is_last:
        header = _read_exactly(stream, 3)
        bits = int.from_bytes(header, "little")
        is_last = bits & 1
        block_type = bits >> 1 & 3
        size = bits >> 3
        frame += header + _read_exactly(
            stream, 1 if block_type == _RUN_LENGTH_BLOCK else size
        )
        if len(frame) > max_bytes:
            raise WarcFormatError("too_large")
    return bytes(frame + _read_exactly(stream, checksum_bytes))


def _decompress_frame(
    frame: bytes, decoder: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise WarcFormatError("too_large")
    return decoder.decompress(frame, max_output_size=max_bytes)


def _seek_frame(stream: BinaryIO, start: int, end: float = math.inf) -> None:
    """Seek to the first frame magic number at or after `start`, otherwise past `end` or to EOF."""
    while stream.seek(start) < end:
        chunk = stream.read(_SEARCH_BYTES)
        if (index := chunk.find(FRAME_MAGIC)) >= 0:
            stream.seek(start + index)
        if index >= 0 or len(chunk) < _SEARCH_BYTES:
            return
        start += _SEARCH_BYTES - len(FRAME_MAGIC) + 1
