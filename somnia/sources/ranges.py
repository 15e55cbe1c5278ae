"""Recording folders read by byte ranges: headers without the data, and the data in parts.

``read_recording_headers`` gives the listing of a folder with only the header of each
file in ``content``, which is all that catalogs and validation look at. A night of
recording has some ten megabytes, its header some four kilobytes. ``read_records``
reads a run of data records, so that one long recording can be shared out.

Files are opened with Arrow, which reaches local and shared folders and the common
object stores.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from somnia.sources import edf

FILES_PER_TASK = 256
FORMAT = "recording_headers"


def read_range(path: str, start: int, size: int) -> bytes:
    """``size`` bytes of a file from ``start`` on, or as many as there are."""
    system, place = fs.FileSystem.from_uri(path)
    with system.open_input_file(place) as file:
        return file.read_at(size, start)


def read_header(path: str) -> bytes:
    """The file header and, if it states a number of signals, their headers."""
    first = read_range(path, 0, 256)
    try:
        n_signals = int(first[252:256])
    except ValueError:
        return first
    return first + read_range(path, 256, 256 * n_signals) if n_signals > 0 and len(first) == 256 else first


def read_records(path: str, n_signals: int, samples_per_record: Sequence[int], first: int, count: int) -> np.ndarray:
    """The samples of ``count`` data records from ``first`` on, one row per record."""
    size = sum(samples_per_record)
    data = read_range(path, 256 * (n_signals + 1) + 2 * size * first, 2 * size * count)
    return np.frombuffer(data, dtype="<i2").reshape(-1, size)


@dataclass
class HeaderFiles(InputPartition):
    files: list[tuple[str, dt.datetime, int]]


class HeaderReader(DataSourceReader):
    def __init__(self, folder: str, recursive: bool):
        self.folder, self.recursive = folder.rstrip("/"), recursive

    def partitions(self) -> Sequence[InputPartition]:
        system, base = fs.FileSystem.from_uri(self.folder)
        before = "file:" if isinstance(system, fs.LocalFileSystem) else self.folder.removesuffix(base)
        found = [(before + f.path, f.mtime.replace(microsecond=f.mtime.microsecond // 1000 * 1000), f.size) for f in system.get_file_info(fs.FileSelector(base, recursive=self.recursive))
                 if f.type == fs.FileType.File and f.base_name[0] not in "_."]  # times and names as in Spark's own file sources
        return [HeaderFiles(found[i:i + FILES_PER_TASK]) for i in range(0, len(found), FILES_PER_TASK)]

    def read(self, partition: HeaderFiles) -> Iterator[pa.RecordBatch]:
        paths, times, sizes = zip(*partition.files)
        yield pa.RecordBatch.from_arrays(
            [pa.array(paths), pa.array(times, pa.timestamp("us", "UTC")), pa.array(sizes, pa.int64()),
             pa.array([read_header(p) for p in paths], pa.binary())], names=edf.LISTING_SCHEMA.names)


class RecordingHeaders(DataSource):
    """``spark.read.format("recording_headers").load(folder)``, once registered."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self):
        return edf.LISTING_SCHEMA

    def reader(self, schema) -> HeaderReader:
        return HeaderReader(self.options["path"], self.options.get("recursiveFileLookup", "false").lower() == "true")


def read_recording_headers(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """List every file of a folder with its header alone in ``content``; ``length`` is that of the whole file.

    Empty files are listed too, so that validation reports them.
    """
    spark.dataSource.register(RecordingHeaders)
    return spark.read.format(FORMAT).option("recursiveFileLookup", recursive).load(folder)
