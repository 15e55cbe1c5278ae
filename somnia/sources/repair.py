"""Recordings whose header or end is damaged, written anew so that they can be used."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnia.plans.materialize import checkpointed
from somnia.sources import edf

FIELDS = "path string, reason string, n_records int, changed boolean, length bigint, md5 string"


def write_file(content: bytes, target: str) -> None:
    """Write a file that appears whole or not at all, so that a repeated task does no harm."""
    system, place = fs.FileSystem.from_uri(target)
    parent = place.rsplit("/", 1)[0]
    system.create_dir(parent)
    draft = f"{parent}/.{uuid.uuid4().hex}"
    with system.open_output_stream(draft) as out:
        out.write(content)
    system.move(draft, place)


def repair_edf_files(files: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write every repairable file below ``folder``, which all tasks must reach, with its subfolders and name.

    A repaired file holds its header and complete data records only. A record count that is unknown, or larger than what
    is there, becomes the number of complete records. Returns ``path, n_records, changed, length, md5`` of the files
    written, and ``path, reason`` of the others.
    """
    named = edf.with_header(edf.normalize_listing(files).filter(edf.is_edf_path(F.col("path"))))
    spr = F.col("samples_per_record")
    reason = F.when(~F.col("header_complete"), "incomplete header") \
        .when(~F.forall(spr, lambda v: F.coalesce(v >= 1, F.lit(False))), "invalid samples per record")
    src = named.select("path", "content", "n_signals", F.col("n_records").alias("stated"), spr, reason.alias("reason"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = batch.column("content")
            for r, row in enumerate(batch.drop_columns(["content"]).to_pylist()):
                out = {"path": row["path"], "reason": row["reason"], "n_records": None, "changed": None, "length": None, "md5": None}
                if not row["reason"]:
                    old = contents[r].as_buffer()
                    head, record = 256 * (row["n_signals"] + 1), 2 * sum(row["samples_per_record"])
                    there = (len(old) - head) // record
                    n = row["stated"] if row["stated"] and 1 <= row["stated"] <= there else there
                    if n < 1:
                        out["reason"] = "no complete data record"
                    else:
                        new = old[:head + n * record].to_pybytes()
                        if n != row["stated"]:
                            new = new[:236] + str(n).encode().ljust(8) + new[244:]
                        write_file(new, f"{folder}/{row['path'].split(':', 1)[-1].lstrip('/')}")
                        out |= {"n_records": n, "changed": new != old.to_pybytes(), "length": len(new), "md5": hashlib.md5(new).hexdigest()}
                yield pa.RecordBatch.from_arrays(
                    [pa.array([out[n]], t) for n, t in zip(out, (pa.string(), pa.string(), pa.int32(), pa.bool_(), pa.int64(), pa.string()))], names=list(out))

    results = checkpointed(src.mapInArrow(run, FIELDS))
    others = edf.normalize_listing(files).filter(~edf.is_edf_path(F.col("path"))).select("path", F.lit("not an .edf file").alias("reason"))
    return results.filter("reason is null").drop("reason"), results.filter("reason is not null").select("path", "reason").union(others)
