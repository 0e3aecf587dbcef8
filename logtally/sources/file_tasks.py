"""Byte-level file operations that run inside Spark tasks because no built-in expression covers them."""

import bz2
import codecs
import hashlib
import io
import posixpath
import sys
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_CHARACTERS = 1 << 20
BLOCK_SCHEMA = pa.schema(
    [
        ("file_id", pa.int64()),
        ("lines_before", pa.int64()),
        ("text", pa.string()),
        ("digest", pa.binary()),
    ]
)

_CHUNK_BYTES = 1 << 16
_ROW_OVERHEAD_BYTES = 64


class CorruptArchiveError(OSError):
    """Raised for a corrupt or truncated archive. Only the first ``sound_bytes`` decompressed bytes can be trusted."""

    def __init__(self, message: str, sound_bytes: int):
        super().__init__(message)
        self.sound_bytes = sound_bytes


def _resolve_filesystem(
    uri: str, fs_cache: dict[str, fs.FileSystem]
) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    scheme, _, remainder = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + remainder.lstrip("/")
    authority, _, path = remainder.removeprefix("//").partition("/")
    root = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    if root not in fs_cache:
        filesystem, base_path = fs.FileSystem.from_uri(root)
        fs_cache[root] = fs.SubTreeFileSystem(base_path, filesystem)
    return fs_cache[root], path


def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write each ``content`` to its ``path`` via a temporary file, so task retries never expose a partial file."""
    fs_cache = {}
    for batch in batches:
        for uri, content in zip(batch["path"], batch["content"]):
            filesystem, path = _resolve_filesystem(uri.as_py(), fs_cache)
            parent_dir = posixpath.dirname(path)
            temp_path = f"{parent_dir}/.draft-{uuid4().hex}"
            filesystem.create_dir(parent_dir)
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content.as_buffer())
            filesystem.move(temp_path, path)
        yield batch.select(["path"])


def iter_file_bytes(name: str, stream: BinaryIO) -> Iterator[bytes]:
    """Yield a file's bytes in small chunks, decompressing them if ``name`` ends in ``.gz`` or ``.bz2``.

    An archive must consist only of complete members with valid checksums, without padding. Anything else raises
    :class:`CorruptArchiveError`. The standard readers would mistake a corrupt later member for trailing garbage.
    """
    is_gzip = name.endswith(".gz")
    pending = b""
    decompressed_bytes = 0
    while pending := pending or stream.read(_CHUNK_BYTES):
        if not is_gzip and not name.endswith(".bz2"):
            yield pending
            pending = b""
            continue
        decompressor = (
            zlib.decompressobj(zlib.MAX_WBITS | 16)
            if is_gzip
            else bz2.BZ2Decompressor()
        )
        member_offset = decompressed_bytes
        while not decompressor.eof:
            try:
                chunk = decompressor.decompress(pending, _CHUNK_BYTES)
            except (OSError, zlib.error) as error:
                raise CorruptArchiveError(
                    f"{name} is damaged: {error}", member_offset
                ) from error
            pending = decompressor.unconsumed_tail if is_gzip else b""
            if not (
                chunk
                or pending
                or decompressor.eof
                or (pending := stream.read(_CHUNK_BYTES))
            ):
                raise CorruptArchiveError(f"{name} is cut off", decompressed_bytes)
            decompressed_bytes += len(chunk)
            yield chunk
        pending = decompressor.unused_data


def _iter_uri_bytes(
    uri: str, fs_cache: dict[str, fs.FileSystem], limit: int = sys.maxsize
) -> Iterator[bytes]:
    filesystem, path = _resolve_filesystem(uri, fs_cache)
    with filesystem.open_input_stream(path, compression=None) as stream:
        chunks = iter_file_bytes(uri, stream)
        while limit > 0 and (chunk := next(chunks, None)) is not None:
            yield chunk[:limit]
            limit -= len(chunk)


def verify_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Raise on the first ``path`` that cannot be fully decompressed. Content is streamed and discarded."""
    fs_cache = {}
    for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        deque(_iter_uri_bytes(uri, fs_cache), maxlen=0)
    return iter(())


def iter_text_blocks(name: str, content: bytes) -> Iterator[str]:
    """Yield a file's text in blocks of complete, LF-terminated lines. Archives are decompressed incrementally."""
    for block in _decode_chunks(iter_file_bytes(name, io.BytesIO(content))):
        yield block if block.endswith("\n") else block + "\n"


def _decode_chunks(chunks: Iterable[bytes]) -> Iterator[str]:
    """Decode UTF-8 chunks into text blocks, normalizing line endings to LF. Only the last block can end mid-line."""
    decoder = io.IncrementalNewlineDecoder(
        codecs.getincrementaldecoder("utf-8")("replace"), translate=True
    )
    buffer, size, bom = [], 0, "\N{BYTE ORDER MARK}"
    for text in map(decoder.decode, chunks):
        size += len(text)
        if size >= BLOCK_CHARACTERS and "\n" in text:
            lines, newline, text = text.rpartition("\n")
            yield "".join([*buffer, lines, newline]).removeprefix(bom)
            buffer, size, bom = [], len(text), ""
        buffer.append(text)
    if remainder := "".join([*buffer, decoder.decode(b"", final=True)]).removeprefix(
        bom
    ):
        yield remainder


def _iter_file_blocks(file_id: int, name: str, content: bytes) -> Iterator[dict]:
    hasher, line_count = hashlib.sha256(), 0
    try:
        for block in iter_text_blocks(name, content):
            yield {"file_id": file_id, "lines_before": line_count, "text": block[:-1]}
            hasher.update(block.encode())
            line_count += block.count("\n")
    except CorruptArchiveError:
        yield {"file_id": file_id}
    else:
        yield {"file_id": file_id, "digest": hasher.digest()}


def unpack_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert files to text blocks. Each file ends with a trailer row, which has a digest if it was fully read."""
    files = (
        file
        for batch in batches
        for file in zip(batch["file_id"], batch["file_name"], batch["content"])
    )
    return _to_record_batches(
        block
        for file in files
        for block in _iter_file_blocks(*(value.as_py() for value in file))
    )


def salvage_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Recover blocks of valid, complete lines from each corrupt ``path``, or one null-text row if it has none."""
    fs_cache = {}
    files = (file for batch in batches for file in batch.to_pylist())
    return _to_record_batches(
        block
        for file in files
        for block in _iter_salvaged_blocks(file["file_id"], file["path"], fs_cache)
    )


def _iter_salvaged_blocks(
    file_id: int, uri: str, fs_cache: dict[str, fs.FileSystem]
) -> Iterator[dict]:
    """Yield recoverable blocks. A member is only verified at its end, so read twice to avoid buffering it."""
    try:
        deque(_iter_uri_bytes(uri, fs_cache), maxlen=0)
    except CorruptArchiveError as error:
        line_count = 0
        for block in _decode_chunks(_iter_uri_bytes(uri, fs_cache, error.sound_bytes)):
            if "\n" in block:
                yield {
                    "file_id": file_id,
                    "lines_before": line_count,
                    "text": block.rpartition("\n")[0],
                }
                line_count += block.count("\n")
        if not line_count:
            yield {"file_id": file_id}


def _to_record_batches(blocks: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for block in blocks:
        buffer.append(block)
        size += len(block.get("text", "")) + _ROW_OVERHEAD_BYTES
        if size >= BLOCK_CHARACTERS:
            yield pa.RecordBatch.from_pylist(buffer, BLOCK_SCHEMA)
            buffer, size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, BLOCK_SCHEMA)
