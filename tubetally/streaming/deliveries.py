"""Letting each message of a stream through once, however often it is delivered.

What has been seen is remembered as intervals of offsets. A topic's offsets have
no gaps, so the intervals of a partition soon join into one and the state stays a
few numbers, no matter how many messages have passed or how late a copy arrives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tubetally.session import ship_package

STATE = "starts array<long>, ends array<long>"
#: Every partition is dealt over this many tasks, so that a busy one is no bottleneck.
STRIPES = 8


def unseen(offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which offsets lie in none of the half-open intervals and come first among equals."""
    at = np.searchsorted(starts, offsets, "right")
    new = at == 0 if not len(ends) else (at == 0) | (offsets >= ends[at - 1])
    first = np.zeros(len(offsets), bool)
    first[np.unique(offsets, return_index=True)[1]] = True
    return new & first


def with_offsets(offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The intervals with new offsets put in; intervals that touch become one."""
    starts, ends = np.append(starts, offsets), np.append(ends, offsets + 1)
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    opens = np.append(True, starts[1:] > ends[:-1])
    return starts[opens], np.maximum.reduceat(ends, np.flatnonzero(opens))


def first_deliveries(
    messages: DataFrame,
    reduce: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
    schema: str | None = None,
    stripes: int = STRIPES,
) -> DataFrame:
    """Rows of a stream whose ``(kafka_partition, kafka_offset)`` has not come before.

    With ``reduce`` each group of new rows is summed up at once, in the columns
    of ``schema``, and only the sums go on.
    """
    ship_package(messages.sparkSession)

    def run(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        starts, ends = (np.array(side, np.int64) for side in (state.get if state.exists else ([], [])))
        for frame in frames:
            offsets = frame["kafka_offset"].to_numpy(np.int64) // stripes
            new = unseen(offsets, starts, ends)
            if new.any():
                starts, ends = with_offsets(offsets[new], starts, ends)
                rows = frame[new].drop(columns="_stripe")
                yield reduce(rows) if reduce else rows
        state.update((starts.tolist(), ends.tolist()))

    striped = messages.withColumn("_stripe", F.pmod("kafka_offset", F.lit(stripes)))
    return striped.groupBy("kafka_partition", "_stripe").applyInPandasWithState(
        run, schema or messages.schema, STATE, "append", GroupStateTimeout.NoTimeout
    )
