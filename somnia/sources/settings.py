"""Channel settings of the feature job.

The settings table is configuration, not data: one row per signal label with
its listed nominal rate and, for the channels the feature vector uses, their
position, window and hop. What the feature channels need is turned into literal
expressions. Jobs over all signals of all files join the table by label.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TAPER_RATIO = 0.25
"""Tukey taper ratio shared by all channels."""

RESOLUTION = 250
"""Values kept per channel spectrum."""


@dataclass(frozen=True)
class ChannelSetting:
    channel: str
    nominal_rate: int
    position: int | None
    window: int | None
    hop: int | None


def load_channel_settings(settings: DataFrame) -> list[ChannelSetting]:
    """The settings as a list, for jobs that decode signals."""
    rows = settings.select("channel", "nominal_rate", "position", "window", "hop").collect()
    return [ChannelSetting(r.channel, r.nominal_rate, r.position, r.window, r.hop) for r in rows]


def selected_channels(settings: list[ChannelSetting]) -> list[ChannelSetting]:
    """Channels with a position, in feature order; each needs a window and hop."""
    chosen = sorted((s for s in settings if s.position is not None), key=lambda s: s.position)
    for s in chosen:
        if s.window is None or s.hop is None:
            raise ValueError(f"selected channel {s.channel!r} has no window or hop")
    return chosen


def with_listed_rate(signals: DataFrame, settings: DataFrame) -> DataFrame:
    """Add ``listed`` and ``nominal_rate`` (null if not listed) to rows with the label ``channel``."""
    listed = settings.select("channel", "nominal_rate", F.lit(True).alias("listed"))
    return signals.join(listed, "channel", "left").withColumn("listed", F.coalesce("listed", F.lit(False)))


def nominal_rate_map(settings: list[ChannelSetting]) -> Column:
    """``map<string,int>`` literal from label to listed rate."""
    if not settings:
        return F.create_map().cast("map<string,int>")
    kv = []
    for s in settings:
        kv += [F.lit(s.channel), F.lit(s.nominal_rate)]
    return F.create_map(*kv)
