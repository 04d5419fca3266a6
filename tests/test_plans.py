"""Plan properties: no Python evaluation, pruned scans, partition-independent results."""

import re

import pytest

from casework.jobs import fields, prepare, quality, reports

PYTHON_NODES = ("EvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas", "ArrowEvalPython")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    fields.clean_text, fields.classify_severity, fields.lexicon_sentiment, fields.parse_dates,
    prepare.dedup_keep_first, prepare.drop_orphans, quality.duplicate_rows, quality.null_profile,
    reports.top_types_by_customer_type, reports.customer_complaint_history, reports.complaint_summary_ext,
    reports.late_arrivals,
])
def test_no_python_in_batch_plans(spark, small, query):
    text = plan_text(query(spark, small))
    assert not any(node in text for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, small):
    text = plan_text(fields.clean_text(spark, small))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and all(set(s.split(",")) == {"record_seq:bigint", "complaint_text:string"} for s in schemas)
    text = plan_text(reports.top_complaining_customers(spark, small))
    assert "PushedFilters: [IsNotNull(customer_uuid)]" in text


def test_first_record_dedup_limits_before_the_shuffle(spark, small):
    text = plan_text(prepare.dedup_keep_first(spark, small))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_results_do_not_depend_on_partition_count(spark, small):
    results = []
    for n in ("3", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        results.append(sorted(reports.complaint_analytics(spark, small).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
