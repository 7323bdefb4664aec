"""Read the first CSV member of ZIP archives, which Spark's built-in CSV source does not support.

The three main functions run inside `mapInArrow` tasks on batches of `path`, `source` and `fault`.
A source is either the file's bytes or its storage URI. Files that already have a fault are passed
through without being unzipped. Members are streamed in blocks, so memory use does not depend on
their size. This module is shipped to the executors with the tasks, so any project modules it
imports must be shipped too.
"""

import codecs
import csv
import io
import lzma
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import batched, islice

import numpy as np
import pyarrow as pa
import pyarrow.csv as arrow_csv

from airledger.task_storage import resolve_filesystem

BLOCK_BYTES = 4 << 20

_ROWS_PER_BATCH = 10_000
# Far larger than any valid field. The limit stops an unterminated quote from exhausting memory.
_MAX_FIELD_SIZE = 64 << 20

# Exceptions that reading a corrupt archive can raise.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    csv.Error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

Aliases = Mapping[str, Sequence[str]]
Batches = Iterator[pa.RecordBatch]
Chunk = tuple[Sequence[int], list[pa.Array]]
Record = tuple[int, list[str]]


class StorageError(Exception):
    """A storage read failed. The archive may still be valid, so the task fails and is retried."""


def list_members(files: Batches) -> Batches:
    """Replace `source` with `csv_member`, and record faults found in the ZIP central directory."""
    for batch in files:
        results = [
            (archive.fault, archive.member_name) for archive in _iter_archives([batch])
        ]
        yield (
            batch.drop_columns(["source", "fault"])
            .append_column("fault", _to_string_array(fault for fault, _ in results))
            .append_column(
                "csv_member", _to_string_array(member for _, member in results)
            )
        )


def match_headers(files: Batches, aliases: Aliases) -> Batches:
    """Yield each target column's source header and 1-based position, per archive with a CSV."""
    for archive in _iter_archives(files):
        if archive.fault is None:
            header = archive.header()
            indices = [
                find_column(header, candidates) for candidates in aliases.values()
            ]
            yield pa.record_batch(
                {
                    "path": _to_string_array([archive.path] * len(indices)),
                    "target_column": _to_string_array(aliases),
                    "source_header": _to_string_array(
                        None if idx is None else header[idx] for idx in indices
                    ),
                    "field_position": pa.array(
                        [None if idx is None else idx + 1 for idx in indices],
                        pa.int32(),
                    ),
                }
            )


def unpack_records(
    files: Batches, aliases: Aliases, columns: Sequence[str], thin_out: bool = False
) -> Batches:
    """Yield batches of `path`, `fault`, `missing_columns`, `record_number` and string `columns`.

    Each member is decompressed and validated in a single pass, so every file ends with a trailer
    row (record number 0) that carries its fault, if any. Callers must discard the preceding
    records of a file whose trailer has a fault.

    Use `thin_out` for checks that validate each value independently. It may skip records whose
    values all appeared in earlier records, but always keeps the last record.
    """
    return _coalesce_batches(_unpack_archives(files, aliases, columns, thin_out))


def _unpack_archives(
    files: Batches, aliases: Aliases, columns: Sequence[str], thin_out: bool
) -> Batches:
    output_columns = ["path", "fault", "missing_columns", "record_number", *columns]
    trailer = [0], [_to_string_array([None])] * len(columns)

    def build_batch(metadata: Sequence[str | None], chunk: Chunk) -> pa.RecordBatch:
        record_numbers, values = chunk
        metadata_arrays = (
            pa.repeat(value, len(record_numbers))
            for value in _to_string_array(metadata)
        )
        return pa.record_batch(
            [*metadata_arrays, pa.array(record_numbers, pa.int64()), *values],
            names=output_columns,
        )

    for archive in _iter_archives(files):
        fault, missing_detail = archive.fault, None
        if fault is None:
            header = archive.header()
            indices = {
                name: find_column(header, candidates)
                for name, candidates in aliases.items()
            }
            missing_columns = [name for name, idx in indices.items() if idx is None]
            try:
                if missing_columns:
                    archive.read_to_end()
                    fault, missing_detail = "missing_columns", ", ".join(
                        missing_columns
                    )
                else:
                    chunks = archive.chunks(
                        len(header), [indices[name] for name in columns]
                    )
                    for chunk in (
                        map(_keep_first_occurrences, chunks) if thin_out else chunks
                    ):
                        yield build_batch([archive.path, None, None], chunk)
            except _CORRUPT_ARCHIVE_ERRORS:
                fault = "unreadable"
        yield build_batch([archive.path, fault, missing_detail], trailer)


def _coalesce_batches(batches: Batches) -> Batches:
    """Combine batches up to roughly `BLOCK_BYTES` each to reduce Spark's per-batch overhead."""
    buffered, size = [], 0
    for batch in batches:
        buffered.append(batch)
        size += batch.get_total_buffer_size()
        if size >= BLOCK_BYTES:
            yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()
            buffered, size = [], 0
    if buffered:
        yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()


def find_column(header: Sequence[str], candidates: Sequence[str]) -> int | None:
    """Return the header index of the first matching candidate name, or None.

    Prefer its leftmost exact match, falling back to its rightmost case-insensitive match.
    """
    index_by_lower_name = {name.lower(): idx for idx, name in enumerate(header)}
    for candidate in candidates:
        if candidate.lower() in index_by_lower_name:
            return (
                header.index(candidate)
                if candidate in header
                else index_by_lower_name[candidate.lower()]
            )
    return None


class _StoredFile(io.RawIOBase):
    """A seekable file wrapper that reads only the requested byte ranges from storage."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def read(self, size: int = -1) -> bytes:
        remaining = self._file.size() - self._file.tell()
        if remaining <= 0:
            return b""
        try:
            return self._file.read(remaining if size < 0 else min(size, remaining))
        except OSError as exc:
            raise StorageError(exc) from exc


class _ValidatingTextStream(io.BufferedIOBase):
    """A stream that validates a ZIP member as UTF-8 and appends the sentinel line `end_mark`.

    The sentinel parses as a separate record unless the input ends inside a quoted field.
    CRLF is never split across blocks, because Arrow would drop the LF, even within quotes.
    """

    def __init__(self, member: zipfile.ZipExtFile) -> None:
        self.end_mark = uuid.uuid4().hex
        self._member, self._last_line = member, io.BytesIO(
            f"\n{self.end_mark}\n".encode()
        )
        self._decoder = codecs.getincrementaldecoder("utf-8")()

    def readable(self) -> bool:
        return True

    def read(self, size: int) -> bytes:
        block = self._member.read(size - 1)
        is_last = len(block) < size - 1
        if block.endswith(b"\r") and self._member.peek(1).startswith(b"\n"):
            block += self._member.read(1)
        self._decoder.decode(block, is_last)
        return block + self._last_line.read(size - len(block)) if is_last else block

    read1 = read


class _Archive:
    """A landed ZIP file. Only its central directory is read on construction."""

    def __init__(self, path: str, file: io.IOBase, fault: str | None) -> None:
        self.path = path
        self.fault = fault
        self.member_name = None
        if fault is not None:
            return
        try:
            self._zip = zipfile.ZipFile(file)
        except _CORRUPT_ARCHIVE_ERRORS:
            self.fault = "not_zip"
            return
        members = self._zip.infolist()
        csv_members = [
            member for member in members if member.filename.lower().endswith(".csv")
        ]
        if csv_members:
            self._member = csv_members[0]
            self.member_name = csv_members[0].filename
        else:
            self.fault = "no_csv"

    def read_to_end(self) -> None:
        """Read the entire member, raising on decompression, checksum or UTF-8 errors."""
        text = _ValidatingTextStream(self._zip.open(self._member))
        while text.read(BLOCK_BYTES):
            continue

    def header(self) -> list[str]:
        """Return the header row, or an empty list if unreadable. Ignore invalid bytes after it."""
        try:
            first_record = next(_iter_records(self._zip.open(self._member)), [])
            return [name.encode().decode() for name in first_record]
        except _CORRUPT_ARCHIVE_ERRORS:
            return []

    def chunks(self, width: int, indices: Sequence[int]) -> Iterator[Chunk]:
        """Yield chunks of 1-based record numbers and the columns at `indices`, skipping the header.

        Arrow parses records with exactly `width` fields. It skips ragged rows and fails on records
        larger than a block; both cases fall back to Python's slower CSV parser. A checksum
        mismatch, invalid UTF-8 or an unterminated quote raises an error, possibly only after the
        last chunk has been yielded.
        """
        text = _ValidatingTextStream(self._zip.open(self._member))
        ragged_rows: dict[int, str] = {}
        next_number, is_complete = 0, False

        def defer_ragged_row(record: arrow_csv.InvalidRow) -> str:
            ragged_rows[record.number - 1] = record.text
            return "skip"

        def filter_data_records(records: Iterable[Record]) -> Iterator[Record]:
            nonlocal is_complete
            for number, fields in records:
                if fields == [text.end_mark]:
                    is_complete = True
                elif number:
                    yield number, fields

        def parse_ragged_rows(record_numbers: list[int]) -> Iterator[Chunk]:
            parsed = (
                (number, next(csv.reader([ragged_rows.pop(number)])))
                for number in record_numbers
            )
            return _select_columns(filter_data_records(parsed), indices)

        try:
            for batch in self._open_with_arrow(text, width, indices, defer_ragged_row):
                candidate_numbers = np.arange(
                    next_number, next_number + len(batch) + len(ragged_rows) + 1
                )
                valid_numbers = np.setdiff1d(
                    candidate_numbers, list(ragged_rows), assume_unique=True
                )
                next_number, header_rows = int(valid_numbers[len(batch)]), int(
                    valid_numbers[0] == 0
                )
                yield valid_numbers[header_rows : len(batch)], batch[
                    header_rows:
                ].columns
                yield from parse_ragged_rows(
                    [number for number in ragged_rows if number < next_number]
                )
            yield from parse_ragged_rows(list(ragged_rows))
        except pa.ArrowInvalid:
            text = _ValidatingTextStream(self._zip.open(self._member))
            yield from _select_columns(
                filter_data_records(
                    islice(enumerate(_iter_records(text)), next_number, None)
                ),
                indices,
            )
        if not is_complete:
            raise EOFError("the text ends inside a quoted field")

    def _open_with_arrow(
        self,
        text: _ValidatingTextStream,
        width: int,
        indices: Sequence[int],
        on_invalid_row,
    ) -> Batches:
        selected_columns = [str(idx) for idx in indices]
        return arrow_csv.open_csv(
            text,
            arrow_csv.ReadOptions(
                column_names=[str(idx) for idx in range(width)],
                block_size=min(
                    BLOCK_BYTES, self._member.file_size + 2 * len(text.end_mark)
                ),
                use_threads=False,
            ),
            arrow_csv.ParseOptions(
                newlines_in_values=True, invalid_row_handler=on_invalid_row
            ),
            arrow_csv.ConvertOptions(
                include_columns=selected_columns,
                column_types=dict.fromkeys(selected_columns, pa.string()),
                null_values=[""],
                strings_can_be_null=True,
                check_utf8=False,
            ),
        )


def _iter_records(stream: io.BufferedIOBase) -> Iterator[list[str]]:
    csv.field_size_limit(_MAX_FIELD_SIZE)
    text = io.TextIOWrapper(stream, "utf-8-sig", errors="surrogateescape", newline="")
    return filter(None, csv.reader(text))


def _iter_archives(files: Iterable[pa.RecordBatch]) -> Iterator[_Archive]:
    for batch in files:
        for path, source, fault in zip(batch["path"], batch["source"], batch["fault"]):
            with _open_source(source.as_py() or b"") as file:
                yield _Archive(path.as_py(), file, fault.as_py())


@contextmanager
def _open_source(source: bytes | str) -> Iterator[io.IOBase]:
    if isinstance(source, bytes):
        yield io.BytesIO(source)
        return
    file_system, path = resolve_filesystem(source)
    with file_system.open_input_file(path) as file:
        yield _StoredFile(file)


def _select_columns(
    records: Iterable[Record], indices: Sequence[int]
) -> Iterator[Chunk]:
    """Convert the fields at `indices` to columnar chunks. Empty and missing fields become null."""
    for batch in batched(records, _ROWS_PER_BATCH):
        record_numbers, rows = zip(*batch)
        columns = (
            [row[idx] if idx < len(row) else "" for row in rows] for idx in indices
        )
        yield record_numbers, [
            _to_string_array(text or None for text in column) for column in columns
        ]


def _keep_first_occurrences(chunk: Chunk) -> Chunk:
    """Keep records with the first occurrence of a value in any column, plus the last record."""
    record_numbers, columns = chunk
    if len(record_numbers) <= 1:
        return chunk
    encoded_columns = (
        column.dictionary_encode(null_encoding="encode").indices for column in columns
    )
    first_indices = (
        np.unique(codes, return_index=True)[1] for codes in encoded_columns
    )
    row_indices = np.unique(np.concatenate([[len(record_numbers) - 1], *first_indices]))
    return np.take(record_numbers, row_indices), [
        column.take(row_indices) for column in columns
    ]


def _to_string_array(values: Iterable[str | None]) -> pa.Array:
    return pa.array(list(values), pa.string())
