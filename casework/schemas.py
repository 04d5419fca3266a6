"""Declared schemas. Every reader applies one of these; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
TS = T.TimestampNTZType()
BOOL = T.BooleanType()
DEC = T.DecimalType(10, 2)
DATE = T.DateType()


def struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


COMPLAINT_RECORDS = struct(
    ("record_seq", L), ("batch_id", S), ("complaint_uuid", S), ("customer_uuid", S),
    ("complaint_type", S), ("severity", S), ("complaint_text", S), ("complaint_date", S),
    ("status", S), ("priority", I), ("channel", S), ("created_at", TS),
)

CUSTOMER_RECORDS = struct(
    ("record_seq", L), ("batch_id", S), ("customer_uuid", S), ("first_name", S),
    ("last_name", S), ("email", S), ("phone", S), ("age_group", S), ("region", S),
    ("customer_type", S), ("gender", S), ("registration_date", S), ("created_at", TS),
)

RESOLUTION_RECORDS = struct(
    ("resolution_seq", L), ("complaint_uuid", S), ("resolution_status", S),
    ("resolution_date", TS), ("resolution_time_hours", DEC), ("resolver_name", S),
    ("resolution_notes", S), ("customer_satisfaction_score", I), ("created_at", TS),
)

STAGED_BATCHES = struct(
    ("batch_id", S), ("landed_at", TS), ("source_format", S), ("profile", S),
    ("generator_tag", S), ("declared_customers", L), ("declared_complaints", L),
)

SEVERITY_LEVELS = struct(
    ("severity_id", L), ("severity_name", S), ("severity_level", I), ("severity_score", I),
    ("mean_hours", D), ("sd_hours", D), ("keywords", T.ArrayType(S)), ("description", S),
)

COMPLAINT_TYPES = struct(
    ("type_id", L), ("type_name", S), ("category", S), ("description", S),
)

RAW = {
    "complaint_records": COMPLAINT_RECORDS,
    "customer_records": CUSTOMER_RECORDS,
    "resolution_records": RESOLUTION_RECORDS,
    "staged_batches": STAGED_BATCHES,
    "severity_levels": SEVERITY_LEVELS,
    "complaint_types": COMPLAINT_TYPES,
}

# Core warehouse tables.
CORE_CUSTOMERS = struct(
    ("customer_id", L), ("customer_uuid", S), ("age_group", S), ("region", S),
    ("customer_type", S), ("gender", S), ("record_seq", L), ("created_at", TS),
)
CORE_COMPLAINTS = struct(
    ("complaint_id", L), ("complaint_uuid", S), ("customer_id", L), ("type_id", L),
    ("severity_id", L), ("complaint_text", S), ("complaint_date", TS), ("record_seq", L),
    ("source_created_at", TS), ("created_at", TS), ("updated_at", TS),
)
CORE_RESOLUTIONS = struct(
    ("resolution_seq", L), ("complaint_id", L), ("complaint_uuid", S),
    ("resolution_status", S), ("resolution_date", TS), ("resolution_notes", S),
    ("resolution_time_hours", D), ("resolver_name", S), ("customer_satisfaction_score", I),
    ("created_at", TS),
)

# Ext warehouse tables.
EXT_CUSTOMERS = struct(
    ("customer_id", L), ("customer_uuid", S), ("first_name", S), ("last_name", S),
    ("full_name", S), ("email", S), ("email_domain", S), ("phone", S), ("age_group", S),
    ("gender", S), ("region", S), ("customer_type", S), ("customer_segment", S),
    ("registration_date", DATE), ("tenure_days", I), ("record_seq", L),
    ("created_at", TS), ("updated_at", TS),
)
EXT_COMPLAINTS = struct(
    ("complaint_id", L), ("complaint_uuid", S), ("customer_id", L), ("customer_uuid", S),
    ("complaint_type", S), ("complaint_text", S), ("complaint_length", I), ("word_count", I),
    ("severity", S), ("severity_score", I), ("priority", I), ("urgency_score", DEC),
    ("status", S), ("channel", S), ("sentiment", S), ("complaint_date", DATE),
    ("complaint_day_of_week", S), ("complaint_month", S), ("complaint_hour", I),
    ("is_weekend", BOOL), ("resolution_time_hours", DEC), ("record_seq", L),
    ("created_at", TS), ("updated_at", TS),
)
EXT_RESOLUTIONS = struct(
    ("resolution_id", L), ("complaint_id", L), ("complaint_uuid", S),
    ("resolution_status", S), ("resolution_date", TS), ("resolution_time_hours", DEC),
    ("resolver_name", S), ("resolution_notes", S), ("customer_satisfaction_score", I),
    ("created_at", TS), ("updated_at", TS),
)

LOOKUP_SEVERITY = struct(
    ("severity_id", L), ("severity_name", S), ("severity_level", I), ("description", S),
)
LOOKUP_TYPES = struct(
    ("type_id", L), ("type_name", S), ("category", S), ("description", S),
)
