"""The four-way key join and equipment scoring as streams over decoded readings.

Joined on the key alone, a stream must keep every reading for good, as any later one
may carry its key.  ``live_join`` is for jobs that run on: the readings of a sample
lie close together in time and arrive within days, so older ones leave the state.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from plantline.operators import equipment


MAX_SKEW_S = 180
# How far apart the readings of one sample may arrive.
ARRIVE_WITHIN = "4 days"
# How far a partition may lag behind the others before its readings are left out.
PARTITION_LAG = "7 days"


def live_join(readings: DataFrame, max_skew_s: int = MAX_SKEW_S, arrive_within: str = ARRIVE_WITHIN, lag: str = PARTITION_LAG) -> DataFrame:
    """The key join of readings that belong to one sample, with a state that does not grow for good."""
    return equipment.sensor_join(readings.withWatermark("arrival", lag), max_skew_s, arrive_within)


def scored_stream(readings: DataFrame, model: PipelineModel) -> DataFrame:
    """Augmented records of every joined sample, scored by a loaded model."""
    return equipment.fan_out(equipment.score(model, equipment.sensor_join(readings)))
