"""Approximate reports stay within their rank-error bound of the exact answer."""

from pyspark.sql import functions as F

from casework.functions import dates
from casework.jobs import reports
from casework.jobs.context import JobContext
from casework.plans import reports as plans_reports, transform


def within_rank_bound(values, q, got):
    """``got`` is one of ``values`` whose 1-based rank lies within q*n +- 0.01*n + 1."""
    vals = sorted(values)
    n = len(vals)
    ranks = [i + 1 for i, v in enumerate(vals) if abs(v - got) < 1e-9]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_channel_response_times_bound(spark, data_dir):
    source = str(data_dir / "sf0.01")
    ctx = JobContext(spark, source)
    got = {(r.channel, r.month): r for r in reports.channel_response_times(spark, source).collect()}
    kept = transform.ext_complaints(ctx.raw.complaint_records, ctx.sev, ctx.cfg).kept
    firsts = plans_reports.first_resolution_dates(ctx.raw.resolution_records)
    exact = (kept.where(F.col("complaint_ts").isNotNull()).join(firsts, "complaint_uuid")
             .select("channel", F.trunc(F.col("complaint_ts"), "month").alias("month"),
                     dates.hours_between("complaint_ts", "first_resolution_date").alias("h"))
             .groupBy("channel", "month").agg(F.collect_list("h").alias("hs")).collect())
    assert len(exact) == len(got)
    for r in exact:
        g = got[(r.channel, r.month)]
        assert g.resolved == len(r.hs)
        assert within_rank_bound(r.hs, 0.5, g.p50_hours) and within_rank_bound(r.hs, 0.9, g.p90_hours)


def test_resolution_hours_quantiles_bound(spark, small):
    ctx = JobContext(spark, small)
    got = {r.severity_name: r for r in reports.resolution_hours_quantiles(spark, small).collect()}
    exact = (ctx.analytics.where(F.col("resolution_time_hours").isNotNull()).groupBy("severity_name")
             .agg(F.collect_list("resolution_time_hours").alias("hs")).collect())
    assert len(exact) == len(got)
    for r in exact:
        g = got[r.severity_name]
        assert g.record_count == len(r.hs)
        for q, v in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            assert within_rank_bound(r.hs, q, v)


def test_first_ext_rows_are_found_without_joining_all(spark, small, work):
    from casework.jobs import warehouse
    from casework.plans import pipeline
    from casework.sources.warehouse import EXT_TABLES, Warehouse

    warehouse.load_ext(spark, small, root=work)
    ctx, stored = JobContext(spark, small), Warehouse(spark, f"{work}/warehouse", EXT_TABLES)
    preview = pipeline.ext_reports(stored, ctx.raw.resolution_records, ctx.cfg)["analytics_preview"]
    view = pipeline.ext_views(stored, ctx.raw.resolution_records, ctx.cfg)["complaint_analytics_ext"]
    assert preview.collect() == plans_reports.analytics_preview(view).collect() and preview.count() == 10
    plan = preview._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("complaint_text") and "Join LeftSemi" in plan and "GlobalLimit" in plan[plan.index("Join"):]


def test_rows_are_compared_by_short_digests(spark):
    from casework.operators.quality import row_digest

    digest = spark.range(1).select(row_digest(["id"]).alias("d")).first().d
    assert isinstance(digest, bytes | bytearray) and len(digest) == 32
