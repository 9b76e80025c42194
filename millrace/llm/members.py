"""Multi-member gzip files, which tasks write in a single pass and read by byte range.

Folders are URIs that PyArrow can open, such as ``s3://``, ``hdfs://`` or a shared ``file://``.
"""

import gzip
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import chain
from typing import Any, NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from xxhash import xxh3_64


class MemberLocation(NamedTuple):
    """The byte range of a gzip member, with its caller-supplied metadata."""

    about: Any
    offset: int
    length: int


def write_members(
    members: Iterable[tuple[Any, bytes]],
    folder: str,
    name: str,
    max_bytes: int,
    level: int,
) -> Iterator[tuple[str, list[MemberLocation]]]:
    """Write files of about ``max_bytes``, yielding each completed file's name and member locations.

    Each file is written to a temporary path and renamed once complete, with its content hash
    replacing the ``{}`` in ``name``. This makes writes idempotent: a task that runs twice neither
    duplicates nor corrupts the output of another attempt.
    """
    file_system, root = _resolve_filesystem(folder)
    members = iter(members)
    for first in members:
        file_system.create_dir(root)
        temp_path = f"{root}/.{uuid.uuid4().hex}.open"
        digest = xxh3_64()
        locations = []
        with file_system.open_output_stream(temp_path, None, buffer_size=2**20) as file:
            for metadata, content in chain([first], members):
                member = gzip.compress(content, level, mtime=0)
                locations.append(MemberLocation(metadata, file.tell(), len(member)))
                file.write(member)
                digest.update(member)
                if file.tell() >= max_bytes:
                    break
        final_name = name.format(digest.hexdigest())
        file_system.move(temp_path, f"{root}/{final_name}")
        yield final_name, locations


@contextmanager
def opened(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a file for byte-range reads."""
    file_system, root = _resolve_filesystem(folder)
    with file_system.open_input_file(f"{root}/{name}") as file:
        yield file


def read_member(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Read and decompress one gzip member, verifying its checksum."""
    return gzip.decompress(file.read_at(length, offset))


@lru_cache(maxsize=16)
def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
