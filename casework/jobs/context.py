"""Per-call state shared by the steps of one job."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.config import RunConfig
from casework.functions.rules import SeverityRules
from casework.operators.joins import hot_keys
from casework.operators.prepare import complaint_complete
from casework.plans import load, transform, views
from casework.session import shared_dir
from casework.sources.tables import RawTables, read_raw


class JobContext:
    """``text=False`` leaves complaint texts out of the loads: reports need only what is derived from them."""

    def __init__(self, spark: SparkSession, source: str, cfg: RunConfig | None = None, text: bool = True):
        self.spark = spark
        self.source = source
        self.cfg = cfg or RunConfig()
        self.text = text
        self.raw = RawTables(spark, source)
        shared_dir(spark)

    @cached_property
    def sev(self) -> SeverityRules:
        return SeverityRules.from_table(self.raw.severity_levels)

    @cached_property
    def hot_customers(self) -> list:
        """Customer uuids owning at least ``skew_fraction`` of complaint records.

        Found once per job from the customer_uuid column alone.
        """
        column = read_raw(self.spark, self.source, "complaint_records").select("customer_uuid")
        return hot_keys(column, "customer_uuid", self.cfg.skew_fraction)

    def hot_ids(self, customers: DataFrame) -> list:
        """Warehouse ids of the hot customers (as many as there are hot uuids)."""
        if not self.hot_customers:
            return []
        rows = (customers.where(customers["customer_uuid"].isin(self.hot_customers))
                .select("customer_id").limit(len(self.hot_customers)).collect())
        return [r[0] for r in rows]

    @cached_property
    def core(self) -> load.CoreLoad:
        """The core warehouse as a load into an empty warehouse leaves it."""
        complaints = self.complete_complaints
        if not self.text:
            complaints = complaints.withColumn("complaint_text", F.lit(""))
        return load.plan_core_load(self.core_customers, complaints, self.raw.severity_levels,
                                   self.raw.complaint_types, self.raw.resolution_records, self.cfg,
                                   hot_customers=self.hot_customers)

    @cached_property
    def core_customers(self) -> DataFrame:
        return transform.core_customers(self.raw.customer_records)

    @cached_property
    def complete_complaints(self) -> DataFrame:
        """Enriched complete complaints, orphans included, in transform_core columns."""
        enriched = transform.enrich_core_complaints(self.raw.complaint_records, self.sev, self.cfg)
        return enriched.where(complaint_complete()).select(*transform.core_projection(["created_at"]))

    @cached_property
    def core_complaints(self) -> DataFrame:
        """transform_core rows plus the raw landing time ``created_at``."""
        return transform.core_complaints(self.raw.complaint_records, self.core_customers, self.sev, self.cfg,
                                         self.hot_customers, extra=["created_at"])

    @cached_property
    def ext(self) -> load.ExtLoad:
        return load.plan_ext_load(self.raw, self.cfg, self.sev, hot_customers=self.hot_customers, keep_text=self.text)

    @cached_property
    def analytics(self) -> DataFrame:
        c = self.core
        return views.complaint_analytics(c.complaints, c.customers, self.raw.complaint_types,
                                         self.raw.severity_levels, self.raw.resolution_records, self.cfg,
                                         self.hot_ids(c.customers))

    @cached_property
    def summary(self) -> DataFrame:
        return views.complaint_summary(self.analytics)

    @cached_property
    def analytics_ext(self) -> DataFrame:
        e = self.ext
        return views.complaint_analytics_ext(e.complaints, e.customers, self.raw.severity_levels,
                                             self.raw.resolution_records, self.cfg, self.hot_ids(e.customers))

    @cached_property
    def summary_ext(self) -> DataFrame:
        return views.complaint_summary_ext(self.ext.complaints, self.raw.resolution_records)
