"""Take each broker record of a stream once, however late or often it is delivered.

A record is named by its topic, partition and offset.  The ledger keeps, for every
span of offsets of a partition, the ranges that were taken so far.  A partition that
was read without gaps needs one range a span, so the ledger stays small for good and
no time limit is needed: a partition may lag by days.  Spans also spread a busy
partition over many tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Ship the state function by value: workers need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPAN_BITS = 15
RECORDS = "topic string, partition int, offset bigint, key binary, value binary, arrived bigint"


def first_deliveries(messages: DataFrame) -> DataFrame:
    """The records of a message stream without repeats of records that came before."""
    span, arrived = F.shiftright("offset", SPAN_BITS).alias("span"), F.unix_micros("timestamp").alias("arrived")
    rows = messages.select("topic", "partition", "offset", "key", "value", arrived, span)
    taken = rows.groupBy("topic", "partition", "span").applyInPandasWithState(_take, RECORDS, "ranges binary", "append", GroupStateTimeout.NoTimeout)
    return taken.withColumn("timestamp", F.timestamp_micros("arrived")).drop("arrived")


def _take(span: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Rows at offsets outside the ranges of the span, which then grow by them."""
    taken = np.zeros(1 << SPAN_BITS, bool)
    if state.exists:
        for start, end in np.frombuffer(state.get[0], np.int32).reshape(-1, 2):
            taken[start:end] = True
    for frame in frames:
        at = frame["offset"].to_numpy() & ((1 << SPAN_BITS) - 1)
        new = ~taken[at] & ~pd.Series(at).duplicated().to_numpy()
        taken[at] = True
        yield frame.loc[new, ["topic", "partition", "offset", "key", "value", "arrived"]]
    edges = np.flatnonzero(np.diff(taken, prepend=False, append=False))
    state.update((edges.astype(np.int32).tobytes(),))
