"""Builds small EDF files for tests. All recordings here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np


def _field(value, width: int) -> bytes:
    text = str(value).encode("utf-8")
    return text[:width].ljust(width, b" ")


def edf_bytes(signals: list[dict], n_records: int, record_seconds="1", records_field=None,
              data: list[np.ndarray] | None = None) -> bytes:
    """An EDF file. Each signal dict: label, spr, and optional unit, pmin, pmax, dmin, dmax.

    ``data[i]`` holds signal i's int16 samples (n_records·spr); zeros by default.
    """
    ns = len(signals)
    head = (_field("0", 8) + _field("test patient", 80) + _field("test recording", 80)
            + _field("01.01.26", 8) + _field("00.00.00", 8) + _field(256 * (ns + 1), 8) + _field("", 44)
            + _field(n_records if records_field is None else records_field, 8)
            + _field(record_seconds, 8) + _field(ns, 4))
    assert len(head) == 256

    def col(name, width, default):
        return b"".join(_field(s.get(name, default), width) for s in signals)

    sig = (col("label", 16, "") + col("transducer", 80, "") + col("unit", 8, "uV")
           + col("pmin", 8, "-125") + col("pmax", 8, "125") + col("dmin", 8, "-32768")
           + col("dmax", 8, "32767") + col("prefilter", 80, "") + col("spr", 8, "1") + col("reserved", 32, ""))
    assert len(sig) == 256 * ns
    body = b""
    if n_records > 0:
        series = data or [np.zeros(n_records * int(s["spr"]), dtype=np.int16) for s in signals]
        recs = []
        for r in range(n_records):
            for s, x in zip(signals, series):
                k = int(s["spr"])
                recs.append(np.asarray(x[r * k:(r + 1) * k], dtype="<i2").tobytes())
        body = b"".join(recs)
    return head + sig + body


def listing_rows(files: dict[str, bytes], start=dt.datetime(2026, 1, 5)) -> list[tuple]:
    """Rows of a binary file listing: (path, modification_time, length, content)."""
    out = []
    for i, (name, content) in enumerate(sorted(files.items())):
        out.append((f"file:/data/psg/site01/{name}", start + dt.timedelta(hours=i), len(content),
                    bytearray(content)))
    return out


LISTING_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"


def three_channels(n_records: int, rng: np.random.Generator, spr=(125, 125, 125), labels=("EEG", "ECG", "EMG"),
                   extra: list[dict] | None = None) -> tuple[list[dict], list[np.ndarray]]:
    sigs = [{"label": lab, "spr": s} for lab, s in zip(labels, spr)] + (extra or [])
    data = [rng.integers(-3000, 3000, size=n_records * int(s["spr"])).astype(np.int16) for s in sigs]
    return sigs, data
