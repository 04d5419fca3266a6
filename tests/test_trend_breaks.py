"""Breaks in daily counts, against every possible division."""

from itertools import combinations

import numpy as np
import pytest

from casework.jobs import reports
from casework.plans.trend_breaks import stretches


def plain(counts):
    n = len(counts)
    penalty = (np.diff(counts) ** 2).mean() * np.log(n) if n > 1 else 0
    found = []
    for more in range(n):
        for cuts in combinations(range(1, n), more):
            starts = (0, *cuts)
            cost = sum(((counts[a:b] - counts[a:b].mean()) ** 2).sum() for a, b in zip(starts, (*cuts, n))) + penalty * more
            found.append((cost, more, starts))
    least = min(found)[0]
    return list(min(f[1:] for f in found if f[0] <= least + 1e-9 * max(least, 1e-9))[1])


@pytest.mark.parametrize("seed", range(40))
def test_equals_the_best_of_all_divisions(seed):
    r = np.random.RandomState(seed)
    counts = r.poisson(np.repeat(r.choice([1, 4, 12], 3), 4))[:r.randint(1, 12)].astype(float)
    assert stretches(counts) == plain(counts)


def test_finds_shifts_and_leaves_steady_counts_alone():
    r = np.random.RandomState(1)
    assert stretches(np.full(300, 7.0)) == [0]
    found = stretches(r.poisson(np.repeat([20, 60, 30], [200, 150, 250])).astype(float))
    assert len(found) == 3 and abs(found[1] - 200) <= 1 and abs(found[2] - 350) <= 1


def test_stretches_cover_all_days(spark, small):
    rows = sorted(reports.complaint_trend_breaks(spark, small).collect())
    for a, b in zip(rows, rows[1:]):
        if a.complaint_type == b.complaint_type:
            assert (b.first_day - a.last_day).days == 1 and b.change == pytest.approx(b.level - a.level)
        else:
            assert str(a.last_day) == "2025-12-31" and b.change is None
    assert all(r.complaints == pytest.approx(r.level * ((r.last_day - r.first_day).days + 1)) for r in rows)
