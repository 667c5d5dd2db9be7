"""Slow changes in the series that samples make up: lasting shifts of memory use,
and waits that grow ahead of CPU use."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthlens.functions import expressions as E
from healthlens.session import in_small_parts

SHIFTING_COUNTERS = ("available_physical_memory", "working_set", "target_committed", "current_committed", "pages_in_use")
#: Values that make a baseline; how far a value may count; the drift that is
#: ignored; and the sum beyond which the level has shifted, in standard deviations.
BASELINE, FARTHEST, SLACK, ALARM = 24, 3.0, 0.5, 8.0
_SHIFT = "sql_instance string, counter string, shift_at long, detected_at long, level_before double, level_after double"

SLOT_MS = 5 * E.MINUTE_MS
MOST_LAG, LEAST_PAIRS, TIE = 12, 20, 1e-9


def level_shifts(values: np.ndarray) -> Iterator[tuple[int, int, float, float]]:
    """Lasting shifts of a series: (first value of the new level, value that proves
    it, level before, level after), by running sums of the deviations from the
    baseline (CUSUM).  A single value far off adds at most FARTHEST and is forgotten."""
    start = 0
    while start + BASELINE < len(values):
        baseline = values[start : start + BASELINE]
        mean, spread = baseline.mean(), baseline.std(ddof=1)
        sums, since = [0.0, 0.0], [None, None]
        for i in range(start + BASELINE, len(values)):
            off = values[i] - mean
            z = float(np.clip(off / spread, -FARTHEST, FARTHEST)) if spread else FARTHEST * float(np.sign(off))
            for side, push in enumerate((z, -z)):
                sums[side] = max(0.0, sums[side] + push - SLACK)
                since[side] = None if sums[side] == 0 else i if since[side] is None else since[side]
            if max(sums) > ALARM:
                first = since[int(np.argmax(sums))]
                yield first, i, mean, values[first : first + BASELINE].mean()
                start = first
                break
        else:
            return


def memory_shifts(memory: DataFrame) -> DataFrame:
    """When each memory counter of a server moved to a lasting new level, and by how much.

    ``memory`` has one row per sample.  Each series is followed in one task; it has
    at most one value a minute.
    """
    series = memory.select(
        "sql_instance", F.unix_millis("event_time").alias("at"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("counter"), F.col(c).cast("double").alias("value")) for c in SHIFTING_COUNTERS])).alias("v"),
    ).select("sql_instance", "at", "v.*").filter("value is not null")

    def shifts(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        at = rows["at"].to_numpy()
        found = [(*key, at[first], at[proof], before, after) for first, proof, before, after in level_shifts(rows["value"].to_numpy())]
        return pd.DataFrame(found, columns=["sql_instance", "counter", "shift_at", "detected_at", "level_before", "level_after"])

    return series.groupBy("sql_instance", "counter").applyInPandas(shifts, _SHIFT).select(
        "sql_instance", "counter", F.timestamp_millis("shift_at").alias("shift_time"), F.timestamp_millis("detected_at").alias("detected_time"),
        "level_before", "level_after", (F.col("level_after") - F.col("level_before")).alias("size"),
    )


def _slot_means(rows: DataFrame, value: str, *keys: str) -> DataFrame:
    slot = E.time_bucket(F.col("event_time"), SLOT_MS).alias("slot")
    return rows.filter(F.col(value).isNotNull()).groupBy(*keys, slot).agg(F.avg(value).alias(value))


def cpu_leading_waits(system: DataFrame, deltas: DataFrame) -> DataFrame:
    """How many minutes ahead of CPU use each wait type grows or falls.

    Waits and CPU use are averaged over slots of five minutes.  Each wait value is
    paired with the CPU value of the same slot and of the next hour's; a slot
    without values has no pair, so gaps in the log count for nothing.  The lag with
    the strongest correlation is kept, the shortest of equally strong ones.
    """
    cpu = _slot_means(system, "sql_cpu_utilization", "sql_instance")
    waits = _slot_means(deltas, "average_wait_time_delta", "sql_instance", "wait_type").withColumnRenamed("slot", "wait_slot")
    lagged = waits.withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(MOST_LAG)))).withColumn("slot", F.col("wait_slot") + F.col("lag"))
    x, y = "average_wait_time_delta", "sql_cpu_utilization"
    # The built-in correlation fails where one side never changes.
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    lags = (
        in_small_parts(lagged, "sql_instance", "slot").join(cpu, ["sql_instance", "slot"])
        .groupBy("sql_instance", "wait_type", "lag")
        .agg(F.count("*").alias("pairs"), correlation.alias("correlation"), ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("vary"))
        .filter(F.col("vary") & (F.col("pairs") >= LEAST_PAIRS))
    )
    found = lags.groupBy("sql_instance", "wait_type").agg(
        F.array_sort(F.collect_list(F.struct("lag", "correlation", "pairs"))).alias("lags"), F.max(F.abs("correlation")).alias("best")
    )
    strongest = F.filter("lags", lambda g: F.abs(g["correlation"]) > F.col("best") - TIE)[0]
    return found.select("sql_instance", "wait_type", strongest.alias("s")).select(
        "sql_instance", "wait_type", (F.col("s.lag") * (SLOT_MS // E.MINUTE_MS)).cast("int").alias("lag_minutes"), "s.correlation", "s.pairs"
    )
