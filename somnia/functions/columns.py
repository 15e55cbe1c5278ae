"""Column expressions shared by the jobs.

Everything here builds JVM-side Spark expressions (no Python per row), so the
callers stay inside whole-stage code generation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NEG_INF = float("-inf")


def header_text(content: Column, offset, width) -> Column:
    """Fixed-width header field at byte ``offset`` (0-based) as trimmed text.

    Bytes that are no UTF-8, such as a Latin-1 micro sign, become replacement characters.

    ``offset`` and ``width`` may be ints or integer columns. The field is null
    when the binary value is too short to hold it.
    """
    off = offset if isinstance(offset, Column) else F.lit(offset)
    wid = width if isinstance(width, Column) else F.lit(width)
    raw = F.substring(content, off + 1, wid)
    return F.when(F.length(content) >= off + wid, F.trim(F.make_valid_utf8(raw.cast("string"))))


def parse_int(text: Column) -> Column:
    """Integer parse of a header field; ``-32768.0`` reads as -32768, ``2.5`` as null."""
    integral = F.regexp_replace(text, r"^([+-]?[0-9]+)\.0*$", "$1")
    return integral.try_cast("int")


def parse_double(text: Column) -> Column:
    """Double parse of a header field; anything but a plain decimal number is null, ``NaN`` and ``5f`` included."""
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def recording_id(path: Column) -> Column:
    """File name without its final ``.edf``; null for other files."""
    name = file_name(path)
    return F.when(path.endswith(".edf"), F.substring(name, F.lit(1), F.length(name) - 4))


def subject_id(rec_id: Column) -> Column:
    """Second ``-``-separated token of a recording id as a base-10 integer, else null."""
    token = F.trim(F.split_part(rec_id, F.lit("-"), F.lit(2)))
    return F.when(token.rlike(r"^[+-]?[0-9]+$"), token.try_cast("bigint"))


def format_vector(arr: Column) -> Column:
    """``array<double>`` to comma-joined text that parses back to the same doubles.

    Non-finite values are spelled ``Infinity``, ``-Infinity`` and ``NaN``.
    """
    return F.array_join(F.transform(arr, lambda x: x.cast("string")), ",")


def all_finite(arr: Column) -> Column:
    return F.forall(arr, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(math.inf)))


def vector(values: Sequence[float]) -> Column:
    """A constant ``array<double>``. Written as text, it is one constant of the plan and not one for each value."""
    return F.split(F.lit(",".join(repr(float(v)) for v in values)), ",").cast("array<double>")


def split_order_key(rec_id: Column, seed: int = 1738) -> Column:
    """Lowercase hex md5 of ``'<seed>:' || recording_id``; the split ranks rows by it."""
    return F.md5(F.concat(F.lit(f"{seed}:"), rec_id))


def safe_log(power: Column) -> Column:
    """Natural log that keeps ``ln(0) = -Infinity`` (Spark's ``ln`` gives null there)."""
    return F.when(power == 0.0, F.lit(NEG_INF)).otherwise(F.ln(power))


def dot(a: Column, b: Column) -> Column:
    """Inner product of two equally long ``array<double>`` columns."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
