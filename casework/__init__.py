"""casework: Spark jobs for customer-support case data.

The package cleans raw customer and complaint records, scores severity,
urgency and sentiment, reports on data quality, loads a star-schema
warehouse insert-only with dense surrogate keys, and answers trend, backlog
and resolution questions as DataFrames and SQL views.

Layout:
    functions/  Column -> Column rules (text, dates, recodes, scores, draws)
    operators/  DataFrame -> DataFrame building blocks (dedup, keys, quality)
    sources/    readers and writers (Parquet, JSON envelopes, CSV, warehouse)
    plans/      composed jobs (transforms, loads, views, reports, pipelines)
    streaming/  Structured Streaming ingest and running counts
    jobs/       one entry per named query, taking (spark, source_dir)
"""

from casework.config import RunConfig

__all__ = ["RunConfig"]
