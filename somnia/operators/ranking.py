"""Global running totals without a single-partition window.

An ordered running total over a whole table (``row_number()`` with no
partition) puts every row on one task. Here the order is split into a bounded
number of buckets that follow the order (a hex prefix of an md5 key, or score
quantiles): bucket totals form a small table whose prefix sums are broadcast,
and rows are windowed only within their bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEX_PREFIX = 3
"""md5 hex digits per bucket: 4,096 buckets, so the broadcast offset table is bounded."""


def hex_bucket(key: Column, digits: int = HEX_PREFIX) -> Column:
    """Bucket of a lowercase hex key; buckets sort like the keys they hold."""
    return F.substring(key, 1, digits)


def rows_before(df: DataFrame, weight: Column | dict[str, Column], order: Sequence[Column],
                bucket: Column, partition: Sequence[str] = ()) -> DataFrame:
    """Add the total ``weight`` of the rows ordered strictly earlier.

    ``weight`` is one column (result in ``rows_before``) or a dict of output
    name to column for several running totals at once. ``bucket`` must be
    monotone in ``order`` and take a bounded number of values (it sizes the
    broadcast offset table). Rows are ordered within ``partition`` groups,
    which must also be few (labels, splits).
    """
    part = list(partition)
    weights = weight if isinstance(weight, dict) else {"rows_before": weight}
    names = list(weights)
    d = df.withColumn("_bucket", bucket)
    for i, name in enumerate(names):
        d = d.withColumn(f"_w{i}", weights[name].cast("bigint"))
    totals = d.groupBy(*part, "_bucket").agg(*[F.sum(f"_w{i}").alias(f"_t{i}") for i in range(len(names))])
    earlier_buckets = Window.partitionBy(*part).orderBy("_bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, "_bucket", *[
        F.coalesce(F.sum(f"_t{i}").over(earlier_buckets), F.lit(0)).alias(f"_o{i}") for i in range(len(names))])
    within = Window.partitionBy(*part, "_bucket").orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, -1)
    for i in range(len(names)):
        d = d.withColumn(f"_in{i}", F.coalesce(F.sum(f"_w{i}").over(within), F.lit(0)))
    out = d.join(F.broadcast(offsets), [*part, "_bucket"])
    for i, name in enumerate(names):
        out = out.withColumn(name, (F.col(f"_o{i}") + F.col(f"_in{i}")).cast("bigint"))
    drop = ["_bucket"] + [f"_{k}{i}" for i in range(len(names)) for k in ("w", "o", "in")]
    return out.drop(*drop)
