"""A sink of UTF-8 text lines in part files that never exceed a number of bytes.

Tasks count the bytes that they write and begin a new part before one grows too large.
Parts are hidden until their micro-batch commits, in two steps: a list of its parts is
written under the micro-batch's number, then the listed parts get their final names.  If
the query stops in between, the repeated micro-batch finds the list, finishes it and drops
its own parts, so no line is published twice.  A part lives no longer than a micro-batch.

Register with ``spark.dataSource.register(TextParts)`` and write a stream with one string
column with ``format("text_parts").option("maxBytes", n)``.
"""

from __future__ import annotations

import json
import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceStreamArrowWriter, WriterCommitMessage

from tidemark.sources.files import exists, filesystem, write_whole

# Writers run in Python workers, which need only pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GIB = 1 << 30


@dataclass
class Written(WriterCommitMessage):
    """The hidden parts that one task wrote."""

    parts: list[str]


class TextPartWriter(DataSourceStreamArrowWriter):
    def __init__(self, folder: str, most: int):
        self.folder, self.most = folder, most

    def write(self, iterator: Iterator) -> Written:
        """Lines end in a line feed; a null is an empty line.  A single line of more than
        ``most`` bytes has a part of its own."""
        import numpy as np
        import pyarrow.compute as pc
        disk, folder = filesystem(self.folder)
        disk.create_dir(f"{folder}/_hidden", recursive=True)
        parts, out, size = [], None, 0
        for batch in iterator:
            lines = pc.fill_null(batch.column(0), "")
            ends = np.cumsum(pc.binary_length(lines).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
            at = 0
            while at < len(lines):
                done = int(ends[at - 1]) if at else 0
                fit = int(np.searchsorted(ends, done + self.most - size, side="right"))
                if fit <= at and size:
                    out.close()
                    out, size = None, 0
                    continue
                if out is None:
                    parts.append(f"_hidden/{uuid.uuid4().hex}")
                    out = disk.open_output_stream(f"{folder}/{parts[-1]}")
                fit = max(fit, at + 1)
                out.write("".join(f"{line}\n" for line in lines.slice(at, fit - at).to_pylist()).encode())
                size += int(ends[fit - 1]) - done
                at = fit
        if out is not None:
            out.close()
        return Written(parts)

    def commit(self, messages: list[Written | None], batchId: int) -> None:
        disk, folder = filesystem(self.folder)
        listed = f"{folder}/_commits/{batchId}.json"
        disk.create_dir(f"{folder}/_commits", recursive=True)
        if exists(disk, listed):
            self.abort(messages, batchId)
        else:
            hidden = [part for message in messages if message for part in message.parts]
            names = {part: f"part-{batchId:08d}-{i:06d}.txt" for i, part in enumerate(hidden)}
            write_whole(disk, listed, json.dumps(names).encode())
        with disk.open_input_stream(listed) as stream:
            for part, name in json.loads(stream.read()).items():
                if exists(disk, f"{folder}/{part}"):
                    disk.move(f"{folder}/{part}", f"{folder}/{name}")

    def abort(self, messages: list[Written | None], batchId: int) -> None:
        """Drop the parts that this attempt wrote."""
        disk, folder = filesystem(self.folder)
        for message in messages:
            for part in message.parts if message else []:
                disk.delete_file(f"{folder}/{part}")


class TextParts(DataSource):
    """``format("text_parts")``: text lines in parts of limited size."""

    @classmethod
    def name(cls) -> str:
        return "text_parts"

    def schema(self) -> str:
        return "value string"

    def streamWriter(self, schema, overwrite: bool) -> TextPartWriter:
        return TextPartWriter(self.options["path"], int(self.options.get("maxBytes", GIB)))
