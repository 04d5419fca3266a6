"""Days on which the daily number of complaints of a type shifts to a new level."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.config import RunConfig

SAME = 1e-9


def stretches(counts: np.ndarray) -> list[int]:
    """First days of the stretches that fit the counts best, for a penalty per stretch after the first.

    Dynamic programming over the last stretch's start. A start is dropped once
    it is worse than another by more than any later day could make good. Of
    equally good divisions the one with fewer stretches wins, then the one
    whose starts come earlier.
    """
    n = len(counts)
    jumps = np.diff(counts)
    penalty = float((jumps ** 2).mean()) * np.log(n) if n > 1 else 0.0
    total, square = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(counts ** 2))
    best = np.full(n + 1, -penalty)
    starts: list[tuple[int, ...]] = [()]
    open_starts = np.array([0])
    for day in range(1, n + 1):
        spread = square[day] - square[open_starts] - (total[day] - total[open_starts]) ** 2 / (day - open_starts)
        cost = best[open_starts] + spread + penalty
        room = SAME * max(abs(float(cost.min())), SAME)
        equal = open_starts[cost <= cost.min() + room]
        starts.append(min(((*starts[s], int(s)) for s in equal), key=lambda division: (len(division), division)))
        best[day] = cost.min()
        open_starts = np.append(open_starts[cost - penalty <= best[day] + room], day)
    return list(starts[n])


def complaint_trend_breaks(complaints: DataFrame, complaint_types: DataFrame, cfg: RunConfig) -> DataFrame:
    """Stretches of days with a steady daily number of complaints, per type, and the change between them.

    From a type's earliest complaint through the day before the run clock; days
    without complaints count as 0. Only daily counts leave the distributed part.
    """
    last = cfg.as_of.date() - timedelta(days=1)
    daily = (complaints.groupBy("type_id", F.to_date("complaint_date").alias("day")).agg(F.count("*").alias("n"))
             .where(F.col("day") <= F.lit(last)).join(complaint_types.select("type_id", F.col("type_name").alias("complaint_type")), "type_id"))

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        seen = pd.Series(rows["n"].to_numpy(), index=pd.to_datetime(rows["day"]))
        days = pd.date_range(seen.index.min(), last)
        counts = seen.reindex(days, fill_value=0).to_numpy(np.float64)
        first = stretches(counts)
        ends = [*first[1:], len(counts)]
        levels = np.array([counts[a:b].mean() for a, b in zip(first, ends)])
        return pd.DataFrame({"complaint_type": rows["complaint_type"].iloc[0], "first_day": days[first].date, "last_day": days[[e - 1 for e in ends]].date,
                             "complaints": [int(counts[a:b].sum()) for a, b in zip(first, ends)], "level": levels, "change": [None, *np.diff(levels)]})

    return daily.groupBy("type_id").applyInPandas(divide, "complaint_type string, first_day date, last_day date, complaints long, level double, change double")
