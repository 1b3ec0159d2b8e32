"""Unzip downloads and split them at record boundaries, which Spark cannot do natively.

This code runs inside tasks and only locates record boundaries. Spark then distributes the blocks
across the cluster for parsing.
"""

import lzma
import re
import zipfile
import zlib
from collections.abc import Iterator
from itertools import chain, islice
from typing import IO

import numpy as np
import pyarrow as pa

# Matches one semicolon-delimited field. Quoted fields may contain semicolons, line breaks and
# doubled quotes. The regex behaves the same in Python and Java.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!"))[^;\r\n]*+'

BLOCK_SCHEMA = pa.schema(
    {
        "source_row": pa.int32(),
        "member": pa.string(),
        "problem": pa.string(),
        "row_count": pa.int64(),
        "width": pa.int32(),
        "first_record": pa.int64(),
        "part": pa.int64(),
        "text": pa.binary(),
    }
)

_BATCH_BYTES = 1024 * 1024

# Matches a quoted field that contains a delimiter or extends to the end of the buffer.
# Group 1 captures the closing quote, if present.
_QUOTED_DELIMITER_PATTERN = re.compile(
    rb'"(?<![^;\r\n]")(?:[^";\r\n]++|"")*+(?!".)(?:[^"]++|"")*+("?)', re.DOTALL
)
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class _UnreadableFileError(Exception):
    """Raised when a file cannot be parsed as a table. The message is the reason code."""


def cut_batches(
    batches: Iterator[pa.RecordBatch], block_bytes: int, headers_only: bool
) -> Iterator[pa.RecordBatch]:
    """Split each row's ``content`` into blocks, copying its ``file`` metadata to each block."""
    for batch in batches:
        pending_blocks, pending_bytes = [], 0
        for row_index, (content, zipped) in enumerate(
            zip(batch["content"], batch["zipped"])
        ):
            blocks = split_into_blocks(content.as_buffer(), zipped.as_py(), block_bytes)
            for block in islice(blocks, 1 if headers_only else None):
                pending_blocks.append({"source_row": row_index, **block})
                pending_bytes += len(block.get("text", b""))
                if pending_bytes >= _BATCH_BYTES:
                    yield _attach_file_metadata(pending_blocks, batch)
                    pending_blocks, pending_bytes = [], 0
        if pending_blocks:
            yield _attach_file_metadata(pending_blocks, batch)


def split_into_blocks(
    content: bytes | pa.Buffer | None, zipped: bool, block_bytes: int
) -> Iterator[dict]:
    """Yield a header block with the file's metadata, followed by its data blocks.

    The whole file is validated first, so an invalid file yields no data. Validation holds one
    chunk in memory at a time, even for malformed files; splitting a valid file holds one block.
    Blocks with the same ``part`` go to the same task, keeping a small file in one partition.
    """
    if content is None:
        yield {"first_record": 0}
        return
    try:
        width, block_sizes = _measure_blocks(
            _open_content(content, zipped)[1], block_bytes
        )
    except (_UnreadableFileError, *_ARCHIVE_ERRORS) as error:
        problem = (
            str(error) if isinstance(error, _UnreadableFileError) else "damaged_archive"
        )
        yield {"first_record": 0, "problem": problem}
        return

    member, stream = _open_content(content, zipped)
    metadata = {
        "member": member,
        "width": width,
        "row_count": sum(count for _, count in block_sizes) - 1,
    }
    first_record = offset = 0
    for length, count in block_sizes:
        position = {"first_record": first_record, "part": offset // block_bytes}
        text = stream.read(length)
        if count:
            yield {**metadata, **position, "text": text}
        first_record = first_record + count
        offset = offset + length


def _open_content(
    content: bytes | pa.Buffer, zipped: bool
) -> tuple[str | None, IO[bytes]]:
    """Return the first ZIP member's name (or None) and a stream, without copying ``content``."""
    if not zipped:
        return None, pa.BufferReader(content)
    archive = zipfile.ZipFile(pa.BufferReader(content))
    if not archive.infolist():
        raise _UnreadableFileError("empty_archive")
    first_member = archive.infolist()[0]
    return first_member.filename, archive.open(first_member)


def _measure_blocks(
    stream: IO[bytes], block_bytes: int
) -> tuple[int, list[tuple[int, int]]]:
    """Return the column count and (bytes, records) per block. The header is its own block."""
    width, block_sizes, offset = 0, [], 0
    for line_ends, field_counts in _scan_lines(stream, block_bytes):
        if not width and field_counts.any():
            header_idx = np.argmax(field_counts > 0)
            block_sizes.append((int(line_ends[header_idx]) - offset, 1))
            width = int(field_counts[header_idx])
            offset = int(line_ends[header_idx])
            field_counts = field_counts[header_idx + 1 :]
        if (field_counts > width).any():
            raise _UnreadableFileError("long_record")
        block_sizes.append(
            (int(line_ends[-1]) - offset, int(np.count_nonzero(field_counts)))
        )
        offset = int(line_ends[-1])
    if not width:
        raise _UnreadableFileError("no_records")
    return width, block_sizes


def _scan_lines(
    stream: IO[bytes], chunk_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each chunk's exclusive line-end offsets and field counts (0 for empty lines).

    Partial lines are not buffered. Only their delimiter count is carried over, along with a
    prefix of at most two bytes that restores the parser state at the start of the next chunk.
    """
    state_prefix = b""
    pending_delimiters = 0
    offset = 0
    for chunk in chain(iter(lambda: stream.read(chunk_bytes), b""), [b"\n"]):
        text = state_prefix + chunk
        start = offset - len(state_prefix)
        offset = offset + len(chunk)
        masked = np.frombuffer(bytearray(text), np.uint8)
        masked[: len(state_prefix)] = 0
        state_prefix = {b"\r": b"", b"\n": b"", b";": b";"}.get(text[-1:], b"x")
        for match in _QUOTED_DELIMITER_PATTERN.finditer(text):
            masked[match.start() : match.end()] = 0
            if match.end() == len(text):
                state_prefix = b'"' + match[1]

        semicolons = np.flatnonzero(masked == ord(";"))
        line_breaks = np.flatnonzero((masked == ord("\n")) | (masked == ord("\r")))
        if len(line_breaks):
            cumulative_delimiters = np.searchsorted(semicolons, line_breaks)
            field_counts = (
                np.diff(cumulative_delimiters, prepend=-pending_delimiters) + 1
            )
            yield start + line_breaks + 1, field_counts * (
                np.diff(line_breaks, prepend=-1) > 1
            )
            pending_delimiters = -cumulative_delimiters[-1]
        pending_delimiters += len(semicolons)
    if state_prefix:
        raise _UnreadableFileError("unclosed_quote")


def _attach_file_metadata(blocks: list[dict], batch: pa.RecordBatch) -> pa.RecordBatch:
    block_batch = pa.RecordBatch.from_pylist(blocks, BLOCK_SCHEMA)
    return block_batch.append_column(
        "file", batch["file"].take(block_batch["source_row"])
    )
