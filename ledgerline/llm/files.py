"""Binary files that tasks write and read, by URI.

A task that is run again writes new files under new names. Only the files that
its successful attempt reports are listed, so readers never see leftovers.
"""

from __future__ import annotations

import uuid

from pyarrow import NativeFile, fs


def create(folder: str, suffix: str) -> tuple[str, NativeFile]:
    """A new file in ``folder``: its URI and an output stream."""
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, system.open_output_stream(path)


def open_stream(uri: str) -> NativeFile:
    """For reading from start to end."""
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_stream(path)


def open_random(uri: str) -> NativeFile:
    """For reading at any offset."""
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)
