"""Weighted samples follow their chances, draw by draw."""

from collections import Counter

from casework.jobs import reports
from casework.plans import review

# Weights made up for the test; the last three count as 1.
WEIGHTS = {1: 16.0, 2: 8.0, 3: 4.0, 4: None, 5: 0.0, 6: -3.0}
CHI_SQUARE_5 = 20.5  # exceeded with a chance of 0.001


def chi_square(seen, chance, n):
    return sum((seen[k] - n * p) ** 2 / (n * p) for k, p in chance.items())


def test_first_and_second_draws(spark):
    worth = {k: max(w or 1.0, 1.0) for k, w in WEIGHTS.items()}
    # Groups of the same six weights stand for many independent samples.
    n = 20_000
    rows = spark.range(6 * n).selectExpr("id", "cast(id div 6 as int) as kind", "cast(id % 6 + 1 as int) as place").join(
        spark.createDataFrame(list(WEIGHTS.items()), "place int, weight double"), "place")
    got = review.weighted_sample(rows, "kind", "weight", "id", 2, seed=7).select("kind", "draw_number", "place").collect()
    draws = {(r.kind, r.draw_number): r.place for r in got}
    assert len(draws) == 2 * n
    first = Counter(draws[k, 1] for k in range(n))
    total = sum(worth.values())
    assert chi_square(first, {k: w / total for k, w in worth.items()}, n) < CHI_SQUARE_5
    second = Counter(draws[k, 2] for k in range(n) if draws[k, 1] == 1)
    assert chi_square(second, {k: w / (total - 16) for k, w in worth.items() if k != 1}, first[1]) < CHI_SQUARE_5


def test_every_type_gives_its_share(spark, odd):
    got = reports.complaint_review_sample(spark, odd, size=5)
    every = {r.complaint_type: r["count"] for r in reports.complaint_review_sample(spark, odd, size=10**9).groupBy("complaint_type").count().collect()}
    assert {r.complaint_type: r["count"] for r in got.groupBy("complaint_type").count().collect()} == {t: min(5, n) for t, n in every.items()}
    assert sorted(got.collect()) == sorted(reports.complaint_review_sample(spark, odd, size=5).collect())
