"""Reports over the views and the warehouse tables.

Every sort lists the remaining key columns as tie-breakers so results are
deterministic. Top-k reports plan as a per-task top-k merged once
(TakeOrderedAndProject), never as a global sort of all rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casework.config import FINISHED_STATUSES, HIGH_PRIORITY_SEVERITIES, RunConfig
from casework.functions import dates, text


# ------------------------------------------------------------ core view reports

def resolved_by_region_severity(analytics: DataFrame) -> DataFrame:
    return (
        analytics.where(F.col("resolution_status") == "Resolved")
        .groupBy("region", "severity_name")
        .agg(F.count(F.lit(1)).alias("complaint_count"),
             F.avg("resolution_time_hours").alias("avg_resolution_time"))
        .orderBy(F.col("complaint_count").desc(), "region", "severity_name")
    )


def top_types_by_customer_type(analytics: DataFrame, k: int = 10) -> DataFrame:
    """The k largest (customer type, complaint type) groups overall."""
    return (
        analytics.groupBy("customer_type", "complaint_type")
        .agg(F.count(F.lit(1)).alias("complaint_count"))
        .orderBy(F.col("complaint_count").desc(), "customer_type", "complaint_type")
        .limit(k)
    )


def daily_trend(summary: DataFrame, cfg: RunConfig) -> DataFrame:
    """Summary groups per day since the run date minus ``trend_days`` days.

    total_complaints counts summary groups and avg_resolution_time is the
    unweighted mean of their means, as the published report defines them;
    complaint_rows adds the true row count.
    """
    since = (cfg.as_of - timedelta(days=cfg.trend_days)).date()
    return (
        summary.where(F.col("complaint_day") >= F.lit(since))
        .groupBy("complaint_day")
        .agg(F.count(F.lit(1)).alias("total_complaints"),
             F.avg("avg_resolution_hours").alias("avg_resolution_time"),
             F.sum("complaint_count").cast("long").alias("complaint_rows"))
        .orderBy(F.col("complaint_day").desc())
    )


def high_priority_backlog(analytics: DataFrame) -> DataFrame:
    return (
        analytics.where(F.col("severity_name").isin(*HIGH_PRIORITY_SEVERITIES)
                        & F.col("resolution_status").isin("Open", "In Progress"))
        .select("complaint_uuid", "customer_type", "region", "complaint_type", "severity_name",
                "complaint_date", "resolution_status")
        .orderBy("complaint_date", "complaint_uuid", "resolution_status")
    )


def resolution_hours_quantiles(analytics: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of stored hours per severity.

    percentile_approx merges fixed-size sketches per task, so a severity that
    holds most rows does not gather its values in one place.
    """
    q = F.percentile_approx("resolution_time_hours", [0.5, 0.9, 0.99], accuracy)
    return (
        analytics.where(F.col("resolution_time_hours").isNotNull())
        .groupBy("severity_name")
        .agg(F.count(F.lit(1)).alias("record_count"), q.alias("_q"))
        .select("severity_name", "record_count",
                F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
        .orderBy("severity_name")
    )


# ------------------------------------------------------------- ext view reports

def resolved_by_type(analytics_ext: DataFrame) -> DataFrame:
    return (
        analytics_ext.where(F.col("resolution_status") == "Resolved")
        .groupBy("complaint_type")
        .agg(F.count(F.lit(1)).alias("complaint_count"),
             F.avg("resolution_time_hours").alias("avg_resolution_time"))
        .orderBy(F.col("complaint_count").desc(), "complaint_type")
    )


def satisfaction_by_region(analytics_ext: DataFrame) -> DataFrame:
    """True (not truncated) mean satisfaction by region over scored rows."""
    return (
        analytics_ext.where(F.col("customer_satisfaction_score").isNotNull())
        .groupBy("region")
        .agg(F.avg(F.col("customer_satisfaction_score").cast("double")).alias("avg_satisfaction"),
             F.count(F.lit(1)).alias("total_complaints"))
        .orderBy(F.col("avg_satisfaction").desc(), F.col("region").asc_nulls_first())
    )


def daily_trend_ext(summary_ext: DataFrame, cfg: RunConfig) -> DataFrame:
    """Summary days at or after the time stamp as_of minus ``trend_days`` days.

    A day compares as its midnight, so the boundary day counts only when the
    clock stands at midnight.
    """
    since = dates.ts_literal(cfg.as_of - timedelta(days=cfg.trend_days))
    return (
        summary_ext.where(F.col("complaint_day").cast("timestamp_ntz") >= since)
        .select("complaint_day", "total_complaints", "critical_complaints", "high_complaints",
                "resolved_complaints", "avg_resolution_hours")
        .orderBy(F.col("complaint_day").desc())
    )


def analytics_preview(analytics_ext: DataFrame, k: int = 10) -> DataFrame:
    return analytics_ext.orderBy(F.col("complaint_id").asc(), F.col("resolution_seq").asc_nulls_first()).limit(k)


def summary_by_day(summary_ext: DataFrame) -> DataFrame:
    return summary_ext.select("complaint_day", "total_complaints", "resolved_complaints").orderBy(
        F.col("complaint_day").desc())


def severity_counts(complaints_ext: DataFrame) -> DataFrame:
    return (
        complaints_ext.groupBy("severity").agg(F.count(F.lit(1)).alias("complaint_count"))
        .orderBy(F.col("complaint_count").desc(), F.col("severity").asc_nulls_first())
    )


def sentiment_by_channel(transformed_ext: DataFrame) -> DataFrame:
    """Sentiment mix by trimmed channel and complaint month."""
    return (
        transformed_ext.groupBy("channel", F.trunc(F.col("complaint_ts"), "month").alias("month"), "sentiment")
        .agg(F.count(F.lit(1)).alias("complaints"))
        .orderBy("channel", "month", "sentiment")
    )


# ------------------------------------------------------------ warehouse reports

def data_freshness(complaints: DataFrame) -> DataFrame:
    """Latest landing time of the raw records behind loaded complaints."""
    return complaints.agg(F.max("source_created_at").alias("latest_created_at"))


def table_volumes(customers: DataFrame, complaints: DataFrame) -> DataFrame:
    return (
        customers.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("Customers").alias("table_name"), "row_count")
        .unionByName(complaints.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit("Complaints").alias("table_name"), "row_count"))
    )


def _metrics(df: DataFrame, metrics: list[tuple[str, F.Column]]) -> DataFrame:
    """One aggregate pass, then one (metric, value) row per metric."""
    agg = df.agg(*[expr.cast("double").alias(name) for name, expr in metrics])
    return agg.unpivot([], [name for name, _ in metrics], "metric", "value")


def epoch_seconds(ts: F.Column) -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts) / F.lit(1e6)


def load_statistics(customers: DataFrame, complaints: DataFrame, resolutions: DataFrame,
                    complaint_types: DataFrame) -> DataFrame:
    """Core warehouse totals and spreads, one row per metric."""
    c = _metrics(customers, [
        ("customers_total", F.count(F.lit(1))),
        ("distinct_regions", F.count_distinct("region")),
        ("distinct_customer_types", F.count_distinct("customer_type")),
    ])
    k = _metrics(complaints, [
        ("complaints_total", F.count(F.lit(1))),
        ("distinct_types", F.count_distinct("type_id")),
        ("distinct_severities", F.count_distinct("severity_id")),
        ("earliest_complaint", epoch_seconds(F.min("complaint_date"))),
        ("latest_complaint", epoch_seconds(F.max("complaint_date"))),
    ])
    r = _metrics(resolutions, [
        ("resolutions_total", F.count(F.lit(1))),
        ("resolved_count", F.count_if(F.col("resolution_status") == "Resolved")),
        ("avg_resolution_hours", F.avg(F.col("resolution_time_hours").cast("double"))),
    ])
    return c.unionByName(k).unionByName(r)


def load_statistics_ext(customers: DataFrame, complaints: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Ext warehouse totals; resolutions are those matched to loaded complaints."""
    c = _metrics(customers, [
        ("customers_total", F.count(F.lit(1))),
        ("distinct_customer_types", F.count_distinct("customer_type")),
        ("distinct_regions", F.count_distinct("region")),
    ])
    k = _metrics(complaints, [
        ("complaints_total", F.count(F.lit(1))),
        ("distinct_types", F.count_distinct("complaint_type")),
        ("distinct_severities", F.count_distinct("severity")),
    ])
    r = _metrics(resolutions, [
        ("avg_resolution_hours", F.avg(F.col("resolution_time_hours").cast("double"))),
        ("resolutions_total", F.count(F.lit(1))),
        ("avg_satisfaction", F.avg(F.col("customer_satisfaction_score").cast("double"))),
    ])
    return c.unionByName(k).unionByName(r)


def finished_complaints(resolution_records: DataFrame) -> DataFrame:
    """complaint_uuid of every complaint with a Resolved or Closed resolution row."""
    return (resolution_records.where(F.col("resolution_status").isin(*FINISHED_STATUSES))
            .select("complaint_uuid").distinct())


def customer_complaint_history(customers: DataFrame, complaints: DataFrame, severity_levels: DataFrame,
                               resolution_records: DataFrame) -> DataFrame:
    """Per loaded customer: counts and first/last complaint dates.

    The per-customer aggregate combines map-side, so a customer with a large
    share of complaints reaches the reducer as one partial row per task.
    """
    sev = F.broadcast(severity_levels.select("severity_id", "severity_name"))
    done = finished_complaints(resolution_records).withColumn("_done", F.lit(True))
    c = complaints.select("complaint_uuid", "customer_id", "severity_id", "complaint_date").join(sev, "severity_id")
    c = c.join(done, "complaint_uuid", "left")
    per = c.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("complaints"),
        F.count_if(F.col("severity_name").isin(*HIGH_PRIORITY_SEVERITIES)).alias("high_priority"),
        F.count_if(F.col("_done").isNull()).alias("unresolved"),
        F.min("complaint_date").alias("first_complaint"),
        F.max("complaint_date").alias("last_complaint"),
    )
    out = customers.select("customer_id", "customer_uuid").join(per, "customer_id", "left")
    return out.select(
        "customer_uuid",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("complaints", "high_priority", "unresolved")],
        "first_complaint", "last_complaint",
    )


AGE_BANDS = (("future", None, -1), ("0-1", 0, 1), ("2-7", 2, 7), ("8-30", 8, 30), ("31-90", 31, 90),
             ("91+", 91, None))


def age_band(days: F.Column) -> F.Column:
    expr = None
    for name, lo, hi in AGE_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (days >= lo)
        if hi is not None:
            cond = cond & (days <= hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def backlog_aging(complaints: DataFrame, severity_levels: DataFrame, resolution_records: DataFrame,
                  cfg: RunConfig) -> DataFrame:
    """Loaded complaints without a finished resolution, by severity and age band."""
    sev = F.broadcast(severity_levels.select("severity_id", "severity_name"))
    open_ = complaints.join(finished_complaints(resolution_records), "complaint_uuid", "left_anti")
    return (
        open_.join(sev, "severity_id")
        .withColumn("band", age_band(dates.elapsed_days("complaint_date", cfg.as_of)))
        .groupBy("severity_name", "band")
        .agg(F.count(F.lit(1)).alias("complaints"), F.min("complaint_date").alias("oldest"))
        .orderBy("severity_name", "band")
    )


# ----------------------------------------------------------------- raw reports

def top_complaining_customers(complaint_records: DataFrame, k: int = 20) -> DataFrame:
    """The k customer uuids with most complaint records and their share.

    Counts combine map-side; the total is a scalar subquery, not a join.
    """
    named = complaint_records.where(F.col("customer_uuid").isNotNull())
    total = named.select(F.count(F.lit(1))).scalar()
    return (
        named.groupBy("customer_uuid").agg(F.count(F.lit(1)).alias("complaints"))
        .orderBy(F.col("complaints").desc(), "customer_uuid").limit(k)
        .withColumn("share", F.col("complaints") / total)
    )


def approx_distinct_customers_daily(complaint_records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per complaint day (HyperLogLog++)."""
    ts = dates.parse_timestamp("complaint_date")
    return (
        complaint_records.where(F.col("customer_uuid").isNotNull())
        .withColumn("complaint_day", F.to_date(ts))
        .where(F.col("complaint_day").isNotNull())
        .groupBy("complaint_day")
        .agg(F.approx_count_distinct("customer_uuid", rsd).alias("customers"))
        .orderBy("complaint_day")
    )


def late_arrivals(complaint_records: DataFrame) -> DataFrame:
    """Per batch: how many days after the complaint time records landed."""
    ts = dates.parse_timestamp("complaint_date")
    df = complaint_records.withColumn("_ts", ts).withColumn("_lag", dates.floor_days("_ts", F.col("created_at")))
    parsed = F.col("_ts").isNotNull()
    return (
        df.groupBy("batch_id")
        .agg(F.count_if(parsed).alias("record_count"),
             F.count_if(parsed & (F.col("_lag") > 7)).alias("late_rows"),
             F.max("_lag").cast("int").alias("max_lag_days"),
             F.count_if(parsed & (F.col("_ts") > F.col("created_at"))).alias("future_rows"),
             F.count_if(~parsed).alias("unparsed_rows"))
        .orderBy("batch_id")
    )


def batch_reconciliation(staged_batches: DataFrame, customer_records: DataFrame,
                         complaint_records: DataFrame) -> DataFrame:
    """Declared against arrived record counts for every batch seen anywhere."""
    cust = customer_records.groupBy("batch_id").agg(F.count(F.lit(1)).alias("actual_customers"))
    comp = complaint_records.groupBy("batch_id").agg(F.count(F.lit(1)).alias("actual_complaints"))
    m = staged_batches.select("batch_id", "declared_customers", "declared_complaints")
    j = m.join(cust, "batch_id", "full").join(comp, "batch_id", "full")
    ac = F.coalesce(F.col("actual_customers"), F.lit(0)).cast("long")
    ak = F.coalesce(F.col("actual_complaints"), F.lit(0)).cast("long")
    return j.select(
        "batch_id", "declared_customers", ac.alias("actual_customers"), "declared_complaints",
        ak.alias("actual_complaints"),
        (F.col("declared_customers") == ac).alias("customers_match"),
        (F.col("declared_complaints") == ak).alias("complaints_match"),
    ).orderBy("batch_id")


def severity_drift(classified: DataFrame) -> DataFrame:
    """Cross-count of stated against re-derived severity."""
    return (
        classified.groupBy("stated_severity", "severity")
        .agg(F.count(F.lit(1)).alias("record_count"))
        .withColumnRenamed("severity", "derived_severity")
        .orderBy(F.col("record_count").desc(), F.col("stated_severity").asc_nulls_first(), "derived_severity")
    )


def reopened_complaints(resolution_records: DataFrame) -> DataFrame:
    """Resolution rows that reopen a complaint: an Open or In Progress row
    that follows (by resolution_seq) a Resolved or Closed row of the same
    complaint. Windows are per complaint, which holds a handful of rows."""
    w = Window.partitionBy("complaint_uuid").orderBy("resolution_seq")
    finished_before = F.max(F.col("resolution_status").isin(*FINISHED_STATUSES).cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, -1))
    return (
        resolution_records.select("complaint_uuid", "resolution_seq", "resolution_status")
        .withColumn("_done_before", finished_before)
        .where((F.col("_done_before") == 1) & F.col("resolution_status").isin("Open", "In Progress"))
        .select("complaint_uuid", F.col("resolution_seq").alias("reopened_seq"), "resolution_status")
        .orderBy("complaint_uuid", "reopened_seq")
    )


def resolution_sla_breaches(analytics: DataFrame, severity_levels: DataFrame, sigmas: float = 2.0) -> DataFrame:
    """Resolved rows whose actual hours exceed their severity's mean plus
    ``sigmas`` standard deviations, by complaint type and month."""
    law = F.broadcast(severity_levels.select("severity_name", "mean_hours", "sd_hours"))
    rows = (analytics.where(F.col("actual_resolution_hours").isNotNull()).join(law, "severity_name")
            .withColumn("_breach", F.col("actual_resolution_hours") > F.col("mean_hours") + F.lit(sigmas) * F.col("sd_hours")))
    return (
        rows.groupBy("complaint_type", F.trunc(F.col("complaint_date"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("resolved_rows"), F.count_if("_breach").alias("breaches"))
        .withColumn("breach_share", F.col("breaches") / F.col("resolved_rows"))
        .orderBy("complaint_type", "month")
    )


def customer_churn_risk(complaints_ext: DataFrame, customers_ext: DataFrame, k: int = 3,
                        min_negative: int = 2) -> DataFrame:
    """Customers whose last ``k`` complaints are all unfinished, at least
    ``min_negative`` of them negative, with strictly rising urgency.

    The last k per customer are picked with row_number() <= k, which Spark
    limits per task before the shuffle, so a customer with a large share of
    complaints sends at most k rows per task.
    """
    w = Window.partitionBy("customer_id").orderBy(F.col("complaint_date").desc(), F.col("complaint_id").desc())
    last = (complaints_ext.select("customer_id", "complaint_id", "complaint_date", "status", "sentiment",
                                  "urgency_score")
            .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k))

    def nth(n: int) -> F.Column:
        return F.max(F.when(F.col("_rn") == n, F.col("urgency_score").cast("double")))

    per = last.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(~F.coalesce(F.col("status").isin(*FINISHED_STATUSES), F.lit(False))).alias("_open"),
        F.count_if(F.col("sentiment") == "Negative").alias("negative_count"),
        F.max("complaint_date").alias("last_complaint_date"),
        *[nth(n).alias(f"_u{n}") for n in range(1, k + 1)],
    )
    rising = F.lit(True)
    for n in range(1, k):
        rising = rising & (F.col(f"_u{n}") > F.col(f"_u{n + 1}"))
    risky = per.where((F.col("_n") == k) & (F.col("_open") == k) & (F.col("negative_count") >= min_negative)
                      & F.coalesce(rising, F.lit(False)))
    return (risky.join(customers_ext.select("customer_id", "customer_uuid"), "customer_id")
            .select("customer_uuid", "negative_count", F.col(f"_u{k}").alias("urgency_first"),
                    F.col("_u1").alias("urgency_last"), "last_complaint_date")
            .orderBy("customer_uuid"))


def first_resolution_dates(resolution_records: DataFrame) -> DataFrame:
    """Per complaint_uuid, the date of its earliest dated resolution row."""
    return (resolution_records.where(F.col("resolution_date").isNotNull())
            .groupBy("complaint_uuid")
            .agg(F.min_by("resolution_date", "resolution_seq").alias("first_resolution_date")))


def channel_response_times(transformed_ext: DataFrame, resolution_records: DataFrame,
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of hours from complaint time to
    its first dated resolution, per trimmed channel and complaint month.

    Percentiles come from mergeable per-task sketches, so a channel holding
    most complaints is never gathered in one place.
    """
    hours = dates.hours_between("complaint_ts", "first_resolution_date")
    q = F.percentile_approx(hours, [0.5, 0.9], accuracy)
    return (
        transformed_ext.where(F.col("complaint_ts").isNotNull())
        .join(first_resolution_dates(resolution_records), "complaint_uuid")
        .groupBy("channel", F.trunc(F.col("complaint_ts"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("resolved"), q.alias("_q"))
        .select("channel", "month", "resolved", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"))
        .orderBy(F.col("channel").asc_nulls_first(), "month")
    )


def daily_backlog_flow(complaints: DataFrame, severity_levels: DataFrame, resolution_records: DataFrame,
                       cfg: RunConfig) -> DataFrame:
    """Complaints opened, closed and open at the end of each day, per severity.

    A complaint closes with its earliest dated Resolved or Closed row, at the
    earliest on the day it opens. If all such rows are undated, it isn't
    counted. Days run from the first opening to the day before the run date.
    """
    closed = (resolution_records.where(F.col("resolution_status").isin(*FINISHED_STATUSES))
              .groupBy("complaint_uuid").agg(F.to_date(F.min("resolution_date")).alias("closed_on"), F.lit(True).alias("finished")))
    spans = (complaints.select("complaint_uuid", "severity_id", F.to_date("complaint_date").alias("opened_on"))
             .join(closed, "complaint_uuid", "left").where("finished is null or closed_on is not null"))
    one, none = F.lit(1).alias("opened"), F.lit(0).alias("opened")
    events = F.array(F.struct(F.col("opened_on").alias("day"), one, F.lit(0).alias("closed")),
                     F.struct(F.when(F.col("closed_on").isNotNull(), F.greatest("closed_on", "opened_on")).alias("day"),
                              none, F.lit(1).alias("closed")))
    flow = (spans.select("severity_id", F.inline(events)).where("day is not null")
            .groupBy("severity_id", "day").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")))
    # From here on there is at most one row per day and severity.
    last = F.lit((cfg.as_of - timedelta(days=1)).date())
    first_days = flow.where("opened > 0").groupBy("severity_id").agg(F.min("day").alias("first"))
    days = (severity_levels.select("severity_id", "severity_name").join(first_days, "severity_id", "left")
            .withColumn("first", F.min("first").over(Window.partitionBy())).where(F.col("first") <= last)
            .select("severity_id", "severity_name", F.explode(F.sequence("first", last)).alias("day")))
    so_far = Window.partitionBy("severity_id").orderBy("day")
    return (days.join(flow, ["severity_id", "day"], "left").fillna(0, ["opened", "closed"])
            .select("day", "severity_name", "opened", "closed", F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("open_at_end"))
            .orderBy("day", "severity_name"))


def length_limits(texts: DataFrame, text_col: str) -> DataFrame:
    """For every length that occurs, in words: texts of at most that length, and words left if all are cut there."""
    lengths = texts.select(F.coalesce(text.word_count(text_col), F.lit(0)).cast("long").alias("token_limit")).groupBy("token_limit").agg(F.count("*").alias("n"))
    # One row per length from here on.
    so_far, every = Window.orderBy("token_limit"), Window.partitionBy()
    fit = F.sum("n").over(so_far)
    kept = F.sum(F.col("n") * F.col("token_limit")).over(so_far) + F.col("token_limit") * (F.sum("n").over(every) - fit)
    return lengths.select("token_limit", fit.alias("documents_fit"), kept.alias("tokens_kept"))
