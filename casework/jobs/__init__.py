"""Named queries. Each takes (spark, source_dir) and returns a DataFrame.

``source_dir`` holds the raw tables as Parquet (complaint_records,
customer_records, resolution_records, staged_batches, severity_levels,
complaint_types). An optional RunConfig sets the clock and the seed.
"""
