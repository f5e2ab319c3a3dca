"""Files on any filesystem that pyarrow knows, for user-defined sources and sinks."""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def filesystem(path: str):
    """The filesystem of a path (local, HDFS, S3, ...) and the path on it."""
    from pyarrow import fs
    if "://" not in path and not path.startswith("file:"):
        return fs.LocalFileSystem(), path
    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    return fs.FileSystem.from_uri(path)


def exists(disk, path: str) -> bool:
    from pyarrow import fs
    return disk.get_file_info(path).type != fs.FileType.NotFound


def write_whole(disk, path: str, content: bytes) -> None:
    """Write a file that readers see whole or not at all."""
    with disk.open_output_stream(f"{path}.new") as stream:
        stream.write(content)
    disk.move(f"{path}.new", path)
