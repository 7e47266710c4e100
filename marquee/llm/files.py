"""Binary files written and read by Spark tasks."""

from __future__ import annotations

import re

from pyarrow import fs


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path`` (a local path or a URI such as hdfs:// or s3://) and the path in it."""
    if re.match(r"file:/+", path):
        path = re.sub(r"^file:/+", "/", path)
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def create(path: str):
    """A new file; its folder is made if missing."""
    store, inner = filesystem(path)
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    return store.open_output_stream(inner, compression=None)


def open_seekable(path: str):
    store, inner = filesystem(path)
    return store.open_input_file(inner)
