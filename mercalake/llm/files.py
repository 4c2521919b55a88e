"""Binary files in the folder that all executors share."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def arrow_address(location: str) -> str:
    """A location as Hadoop writes it, in the form that Arrow's file systems know."""
    location = re.sub("^s3[an]://", "s3://", location)
    return re.sub("^file:/(?!/)", "file:///", location)


def create_file(folder: str, prefix: str, suffix: str):
    """A new file under ``folder`` (any location Arrow can open): its address and the open stream.

    The name is unique to the attempt, so a task that runs again never writes over a file
    that another attempt has finished; only files named in a job's manifest count.
    """
    system, path = fs.FileSystem.from_uri(arrow_address(folder))
    system.create_dir(path, recursive=True)
    name = f"{prefix}-{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", system.open_output_stream(f"{path}/{name}", compression=None)


def open_file(address: str):
    """A finished file, open for reading at any position."""
    system, path = fs.FileSystem.from_uri(arrow_address(address))
    return system.open_input_file(path)
