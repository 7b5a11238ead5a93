"""Activity sessions per key on a stream, by a state of session intervals."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.functions.udfs import update_state
from sparkwright.session import ship_package

_INTERVALS = "first array<long>, last array<long>, rows array<long>"


def merge_intervals(frame: pd.DataFrame, gap: int) -> pd.DataFrame:
    """Join intervals ``name, first, last, rows`` of a name that lie less than ``gap`` apart."""
    frame = frame.sort_values(["name", "first"], kind="stable", na_position="first")
    name = frame["name"].fillna("")
    null = frame["name"].isna()
    same = (name == name.shift()) & (null == null.shift())
    reach = frame["last"].groupby((~same).cumsum()).cummax().shift()
    session = (~same | (frame["first"] - reach >= gap)).cumsum()
    return frame.groupby(session.to_numpy()).agg({"name": "first", "first": "min", "last": "max", "rows": "sum"})


def sessions(stream: DataFrame, name: str, time: str, minutes: int = 30) -> DataFrame:
    """Per name with new rows: ``name, first, last, rows``, arrays with one entry per session so far.

    A session ends with ``minutes`` of silence; times are microseconds. Each task first joins
    its own rows into intervals, so a busy name sends few rows to its state. The state keeps all
    sessions of a name, because a late row may join two old ones. Rows without a time are left out.
    """
    gap = minutes * 60_000_000
    ship_package(stream.sparkSession)

    def partly(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield merge_intervals(frame, gap)

    def join(key, frames, state):
        old = [pd.DataFrame(dict(zip(("first", "last", "rows"), state)))] if state else []
        found = merge_intervals(pd.concat([*old, *frames]).assign(name=""), gap)
        arrays = [found[c].tolist() for c in ("first", "last", "rows")]
        return tuple(arrays), pd.DataFrame({"name": [key[0]], "first": [arrays[0]], "last": [arrays[1]], "rows": [arrays[2]]})

    at = F.unix_micros(time)
    rows = stream.where(F.col(time).isNotNull()).select(
        F.col(name).alias("name"), at.alias("first"), at.alias("last"), F.lit(1).cast("long").alias("rows"))
    parts = rows.mapInPandas(partly, "name string, first long, last long, rows long")
    return update_state(parts, ["name"], join, f"name string, {_INTERVALS}", _INTERVALS)
