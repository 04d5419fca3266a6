"""Row-level cleaning and scoring queries: one output row per input record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.config import NEGATIVE_WORDS, POSITIVE_WORDS, RunConfig
from casework.functions import dates, rules, text
from casework.jobs.context import JobContext
from casework.plans import transform


def parse_dates(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    """Complaint date text parsed to a zone-free time stamp (NULL if invalid)."""
    c = JobContext(spark, source, cfg).raw.complaint_records
    return c.select("record_seq", dates.parse_timestamp("complaint_date").alias("complaint_ts"))


def calendar_features(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    c = JobContext(spark, source, cfg).raw.complaint_records
    cal = dates.core_calendar(dates.parse_timestamp("complaint_date"))
    return c.select("record_seq", *[v.alias(k) for k, v in cal.items()])


def calendar_features_ext(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    c = JobContext(spark, source, cfg).raw.complaint_records
    cal = dates.ext_calendar(dates.parse_timestamp("complaint_date"))
    return c.select("record_seq", *[v.alias(k) for k, v in cal.items()])


def elapsed_days(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    ctx = JobContext(spark, source, cfg)
    ts = dates.parse_timestamp("complaint_date")
    return ctx.raw.complaint_records.select(
        "record_seq", dates.elapsed_days(ts, ctx.cfg.as_of).alias("complaint_age_days"))


def normalize_demographics(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    c = JobContext(spark, source, cfg).raw.customer_records
    return transform.demographics(c).select("record_seq", "age_group", "region", "customer_type", "gender")


def customer_segment(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    ctx = JobContext(spark, source, cfg)
    return transform.ext_customer_fields(ctx.raw.customer_records, ctx.cfg).select(
        "record_seq", "registration_ts", "tenure_days", "customer_segment")


def impute_resolution_hours(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    ctx = JobContext(spark, source, cfg)
    df = ctx.raw.complaint_records.select(
        "record_seq", text.strip_ws("status").alias("status"), text.strip_ws("severity").alias("severity"))
    return df.withColumn("resolution_time_hours",
                         transform.impute_hours("status", "severity", F.col("record_seq"), ctx.sev, ctx.cfg.seed))


def clean_text(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    c = JobContext(spark, source, cfg).raw.complaint_records
    return c.select("record_seq", text.clean_text("complaint_text").alias("complaint_text_clean"))


def strip_fields(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    c = JobContext(spark, source, cfg).raw.complaint_records
    cols = ("complaint_text", "complaint_type", "severity", "status", "channel")
    return c.select("record_seq", *[text.strip_ws(x).alias(x) for x in cols])


def clean_names(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    c = JobContext(spark, source, cfg).raw.customer_records
    df = c.select("record_seq", text.clean_name("first_name").alias("first_name"),
                  text.clean_name("last_name").alias("last_name"))
    return df.withColumn("full_name", text.full_name("first_name", "last_name"))


def clean_email(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    c = JobContext(spark, source, cfg).raw.customer_records
    df = c.select("record_seq", text.clean_email("email").alias("email"))
    return df.withColumn("email_domain", text.email_domain("email"))


def clean_phone(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    c = JobContext(spark, source, cfg).raw.customer_records
    return c.select("record_seq", text.clean_phone("phone").alias("phone"))


def text_stats(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    """Sizes of the scrubbed text (core) and of the trimmed raw text (ext)."""
    c = JobContext(spark, source, cfg).raw.complaint_records
    df = c.select("record_seq", text.clean_text("complaint_text").alias("_clean"),
                  text.strip_ws("complaint_text").alias("_raw"))
    return df.select(
        "record_seq",
        text.code_points("_clean").alias("clean_length"), text.word_count("_clean").alias("clean_word_count"),
        text.code_points("_raw").alias("raw_length"), text.word_count("_raw").alias("raw_word_count"),
    )


def lexicon_sentiment(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    c = JobContext(spark, source, cfg).raw.complaint_records
    df = rules.sentiment_into(c.select("record_seq", "complaint_text"), text.strip_ws("complaint_text"),
                              NEGATIVE_WORDS, POSITIVE_WORDS, hits=("negative_hits", "positive_hits"))
    return df.select("record_seq", "negative_hits", "positive_hits", "sentiment")


def classified(ctx: JobContext) -> DataFrame:
    """record_seq, stated severity and keyword-derived severity of every record."""
    df = ctx.raw.complaint_records.select("record_seq", F.col("severity").alias("stated_severity"),
                                          text.clean_text("complaint_text").alias("_clean"))
    return rules.classify_into(df, ctx.sev, "_clean", "stated_severity", "severity").select(
        "record_seq", "stated_severity", "severity")


def classify_severity(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    return classified(JobContext(spark, source, cfg))


def severity_rank(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    ctx = JobContext(spark, source, cfg)
    return classified(ctx).select("record_seq", "severity", ctx.sev.level("severity").alias("severity_numeric"),
                                  rules.is_high_priority("severity").alias("is_high_priority"))


def urgency_score(spark: SparkSession, source: str, cfg: RunConfig | None = None) -> DataFrame:
    ctx = JobContext(spark, source, cfg)
    df = ctx.raw.complaint_records.select("record_seq", text.strip_ws("severity").alias("severity"), "priority")
    df = df.withColumn("severity_score", ctx.sev.score("severity"))
    return df.select("record_seq", "severity", "severity_score",
                     rules.urgency("severity_score", "priority").alias("urgency_score"))
