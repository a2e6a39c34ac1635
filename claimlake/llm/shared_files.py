"""Binary files in the shared folder, written and read by tasks as streams."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow.fs as pafs
from pyspark import TaskContext


def _located(path: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a URI or an absolute path; Spark's s3a scheme is s3 here."""
    return pafs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


@contextmanager
def new_part(folder: str, suffix: str) -> Iterator[tuple[str, BinaryIO]]:
    """A file of this task's own in ``folder``: its path, and a stream to write to.

    A task that is run again writes another file.  Readers take the names that
    the successful tasks returned, so files of lost tasks are never read.
    """
    path = f"{folder}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{suffix}"
    system, inner = _located(path)
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    with system.open_output_stream(inner) as stream:
        yield path, stream


@contextmanager
def opened(path: str, buffer: int = 1 << 20) -> Iterator[BinaryIO]:
    """A stream over the file that reads ``buffer`` bytes at a time."""
    system, inner = _located(path)
    with system.open_input_stream(inner, buffer_size=buffer) as stream:
        yield stream
