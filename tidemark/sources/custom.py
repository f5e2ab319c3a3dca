"""A user-defined, partitioned and replayable source for the sensor feed.

The feed is a set of partitions, like those of a message bus: ``<feed>/p=<n>/`` holds
Parquet files with ``seq, id, ts, vc, arrived_at`` rows.  A stream keeps a numbered log of
the files that it has found, each with the position of its first row in its partition.
Files may appear in any order: a new one always goes to the end of the log, whatever its
name or time, so positions never shift.  An offset is one position for each partition, and any
part of a partition can be read again from its position.  Only new files are looked at
when a micro-batch is planned; executors read the rows, one task for each piece of a file.

Register with ``spark.dataSource.register(SensorFeedSource)`` and read with
``spark.readStream.format("sensor_feed").option("log", folder).load(feed)``.  The log
belongs to one query, like its checkpoint.  ``maxRowsPerPartition`` limits a micro-batch.
"""

from __future__ import annotations

import json
import sys

from pyspark import cloudpickle
from pyspark.sql.datasource import (DataSource, DataSourceReader,
                                    DataSourceStreamReader, InputPartition)

from tidemark.sources.files import filesystem, write_whole

# Readers run in Python workers; ship this module by value so executors
# need only pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = "seq bigint, id string, ts bigint, vc int, arrived_at timestamp, event_time timestamp"
COLUMNS = ["seq", "id", "ts", "vc", "arrived_at"]


def _found_files(feed: str) -> list[tuple[str, str]]:
    """``(partition, path)`` of all Parquet files, oldest first."""
    from pyarrow import fs
    files, root = filesystem(feed)
    found = []
    for entry in files.get_file_info(fs.FileSelector(root)):
        if entry.type == fs.FileType.Directory and entry.base_name.startswith("p="):
            found += [(f.mtime_ns or 0, f.path, entry.base_name[2:])
                      for f in files.get_file_info(fs.FileSelector(entry.path))
                      if f.base_name.endswith(".parquet") and not f.base_name.startswith((".", "_"))]
    return [(partition, path) for _, path, partition in sorted(found)]


def _open(feed: str, path: str):
    import pyarrow.parquet as pq
    return pq.ParquetFile(filesystem(feed)[0].open_input_file(path))


class FilePiece(InputPartition):
    """Rows ``[start, end)`` of one file."""

    def __init__(self, feed: str, path: str, start: int, end: int):
        self.feed, self.path, self.start, self.end = feed, path, start, end


def _read_piece(piece: FilePiece):
    """Arrow batches of the piece's rows, stamped with their event time.  Row groups
    outside the piece are not read."""
    import pyarrow as pa
    import pyarrow.compute as pc
    utc = pa.timestamp("us", tz="UTC")
    file, at = _open(piece.feed, piece.path), 0
    for group in range(file.metadata.num_row_groups):
        rows = file.metadata.row_group(group).num_rows
        lo, hi = max(piece.start - at, 0), min(piece.end - at, rows)
        at += rows
        if lo >= hi:
            continue
        t = file.read_row_group(group, columns=COLUMNS).slice(lo, hi - lo)
        arrived = t.column("arrived_at")
        if arrived.type.tz is None:
            # Spark stores instants as UTC values without a zone.
            arrived = arrived.cast(pa.timestamp("us")).cast(utc)
        ts = t.column("ts").cast(pa.int64())
        stamp = pc.multiply(ts, 1000).cast(pa.timestamp("us")).cast(utc)
        yield from pa.table({"seq": t.column("seq").cast(pa.int64()), "id": t.column("id").cast(pa.string()),
                             "ts": ts, "vc": t.column("vc").cast(pa.int32()),
                             "arrived_at": arrived.cast(utc), "event_time": stamp}).to_batches()


class FeedLog:
    """The files of a feed in the order in which a query found them.

    Entry ``N`` of the log names new files with their rows, and how far the query may read.
    """

    def __init__(self, feed: str, folder: str):
        from pyarrow import fs
        self.feed, self.known = feed, set()
        self.files: dict[str, list[tuple[str, int, int]]] = {}       # path, first row, row after the last
        self.disk, self.folder = filesystem(folder)
        self.disk.create_dir(self.folder, recursive=True)
        entries = self.disk.get_file_info(fs.FileSelector(self.folder))
        self.entries, self.end = 0, {}
        for entry in sorted(e.path for e in entries if e.base_name.endswith(".json")):
            with self.disk.open_input_stream(entry) as stream:
                self._apply(json.loads(stream.read()))

    def _apply(self, entry: dict) -> None:
        for partition, path, rows in entry["files"]:
            listed = self.files.setdefault(partition, [])
            first = listed[-1][2] if listed else 0
            listed.append((path, first, first + rows))
            self.known.add(path)
        self.end = entry["end"]
        self.entries += 1

    def advance(self, most: int | None) -> dict[str, int]:
        """Log what is new, and return the positions up to which to read: at most
        ``most`` rows of each partition beyond the last ones."""
        files = [(partition, path, _open(self.feed, path).metadata.num_rows)
                 for partition, path in _found_files(self.feed) if path not in self.known]
        sizes = {p: listed[-1][2] for p, listed in self.files.items()}
        for partition, _, rows in files:
            sizes[partition] = sizes.get(partition, 0) + rows
        end = {p: size if most is None else min(size, self.end.get(p, 0) + most) for p, size in sizes.items()}
        if files or end != self.end:
            entry = {"files": files, "end": end}
            write_whole(self.disk, f"{self.folder}/{self.entries:012d}.json", json.dumps(entry).encode())
            self._apply(entry)
        return dict(end)

    def pieces(self, start: dict, end: dict) -> list[FilePiece]:
        return [FilePiece(self.feed, path, max(int(start.get(p, 0)) - first, 0), min(int(end[p]), last) - first)
                for p in sorted(end) for path, first, last in self.files.get(p, [])
                if first < int(end[p]) and last > int(start.get(p, 0))]


class SensorFeedStreamReader(DataSourceStreamReader):
    def __init__(self, feed: str, log: str, most: int | None):
        self.log, self.most = FeedLog(feed, log), most

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        return self.log.advance(self.most)

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return self.log.pieces(start, end)

    def read(self, partition: FilePiece):
        return _read_piece(partition)

    def commit(self, end: dict) -> None:
        """Positions are kept in the query checkpoint; nothing to release."""

    def __getstate__(self) -> dict:
        return {}              # tasks only read the pieces that they are given


class SensorFeedReader(DataSourceReader):
    def __init__(self, feed: str):
        self.feed = feed

    def partitions(self) -> list[InputPartition]:
        return [FilePiece(self.feed, path, 0, _open(self.feed, path).metadata.num_rows)
                for _, path in _found_files(self.feed)]

    def read(self, partition: FilePiece):
        return _read_piece(partition)


class SensorFeedSource(DataSource):
    """``format("sensor_feed")``: the partitioned sensor feed, batch or stream."""

    @classmethod
    def name(cls) -> str:
        return "sensor_feed"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return SensorFeedReader(self.options["path"])

    def streamReader(self, schema) -> DataSourceStreamReader:
        if "log" not in self.options:
            raise ValueError("a stream of the sensor feed needs the option log: a folder of its own")
        most = self.options.get("maxRowsPerPartition")
        return SensorFeedStreamReader(self.options["path"], self.options["log"], int(most) if most else None)
