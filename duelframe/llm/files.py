"""Files that tasks write to and read from the shared folder, on any store Arrow can open."""

from __future__ import annotations

import re

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path in it."""
    uri = re.sub(r"^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def create(uri: str):
    """A stream that writes a new file, with the folders above it."""
    store, path = open_store(uri)
    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return store.open_output_stream(path)


def read(uri: str):
    """A stream that reads a file from its start."""
    store, path = open_store(uri)
    return store.open_input_stream(path)
