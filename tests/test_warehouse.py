"""Load laws: insert-only reruns, dense stable ids, restartable batch loads."""

from pyspark.sql import functions as F

from casework.config import RunConfig
from casework.jobs import quality, warehouse
from casework.jobs.context import JobContext
from casework.operators.keys import assign_dense_ids
from casework.plans import load
from casework.sources.warehouse import CORE_TABLES, Warehouse


def test_dense_ids_follow_order_and_ignore_partitioning(spark):
    df = spark.range(0, 5000, 3).withColumnRenamed("id", "seq").repartition(7)
    ids = assign_dense_ids(df.checkpoint(), "seq", "k", start=10, bucket_rows=100)
    rows = sorted((r.seq, r.k) for r in ids.collect())
    assert [k for _, k in rows] == list(range(11, 11 + len(rows)))
    again = assign_dense_ids(df.coalesce(1).checkpoint(), "seq", "k", start=10, bucket_rows=1000)
    assert sorted((r.seq, r.k) for r in again.collect()) == rows


def test_second_core_load_inserts_nothing(spark, small, work):
    first = warehouse.load_core(spark, small, root=work).count()
    wh = Warehouse(spark, work, CORE_TABLES)
    before = {n: wh.read(n).count() for n in ("customers", "complaints", "complaint_resolutions")}
    _, counts = warehouse.load_core_into(spark, small, work)
    assert counts.customers_inserted == 0 and counts.complaints_inserted == 0 and counts.resolutions_inserted == 0
    after = {n: wh.read(n).count() for n in before}
    assert before == after and after["complaints"] == first
    comp = wh.read("complaints")
    assert comp.select("complaint_uuid").distinct().count() == comp.count()
    assert comp.agg(F.min("complaint_id"), F.max("complaint_id")).first() == (1, comp.count())


def test_core_load_counts_add_up(spark, small, work):
    wh, counts = warehouse.load_core_into(spark, small, work)
    ctx = JobContext(spark, small)
    assert counts.customers_inserted + counts.customers_skipped == ctx.core_customers.count()
    assert counts.complaints_inserted + counts.complaints_skipped + counts.complaints_dropped == \
        ctx.core_complaints.count()


def test_insert_if_absent_law(spark, small, work):
    first = {r.table_name: r for r in warehouse.insert_if_absent(spark, small, store=work).collect()}
    second = {r.table_name: r for r in warehouse.insert_if_absent(spark, small, store=work).collect()}
    ctx = JobContext(spark, small)
    for name in ("customer_records", "complaint_records"):
        n = getattr(ctx.raw, name).count()
        assert first[name].inserted + first[name].skipped == n
        assert second[name].inserted == 0 and second[name].skipped == n


def test_merge_batches_one_at_a_time(spark, small):
    from casework.plans import load, transform
    ctx = JobContext(spark, small)
    recs = transform.demographics(ctx.raw.customer_records)
    cols = ["first_name", "last_name", "email", "phone", "age_group", "region", "customer_type", "gender",
            "registration_date"]
    whole = load.merge_latest(None, recs, "customer_uuid", cols)
    state = None
    for (b,) in ctx.raw.staged_batches.orderBy("landed_at", "batch_id").select("batch_id").collect():
        state = load.merge_latest(state, recs.where(F.col("batch_id") == b), "customer_uuid", cols).checkpoint()
    assert sorted(whole.collect()) == sorted(state.collect())


def test_check_constraints_refuses_bad_rows(spark):
    from casework.operators.constraints import CORE_RULES, check_constraints
    # Made-up rows: a duplicate uuid, a NULL region and a too-long age group.
    bad = spark.createDataFrame(
        [(1, "u1", "18-25", "North", "Basic", "Male"), (2, "u1", "far too long value", None, "Basic", "Male")],
        "customer_id long, customer_uuid string, age_group string, region string, customer_type string, gender string")
    got = {(r.rule, r.column_name): r.violations for r in check_constraints(spark, {"customers": bad}, CORE_RULES).collect()}
    assert got == {("unique", "customer_uuid"): 1, ("not_null", "region"): 1, ("max_length", "age_group"): 1}


def test_sample_resolutions_draws(spark, small):
    from casework.plans import load
    ctx = JobContext(spark, small, RunConfig(sample_size=10_000))
    cand = load.unresolved(ctx.core.complaints, ctx.raw.resolution_records)
    rows = load.sample_resolutions(cand, 10_000, ctx.cfg).collect()
    assert len(rows) == cand.count()
    counts = {}
    for r in rows:
        counts[r.resolution_status] = counts.get(r.resolution_status, 0) + 1
        finished = r.resolution_status in ("Resolved", "Closed")
        assert (r.resolution_date is not None) == finished and (r.resolution_time_hours is not None) == finished
        if finished:
            assert 1 <= r.resolution_time_hours <= 168
            assert r.resolution_notes.endswith(f" - {r.resolution_status} after {r.resolution_time_hours} hours")
    n = len(rows)
    chi2 = sum((c - n / 4) ** 2 / (n / 4) for c in counts.values())
    assert len(counts) == 4 and chi2 < 16.27  # 3 degrees of freedom, 0.001 level


def test_imputed_hours_follow_their_law(spark, data_dir):
    from casework.jobs import fields
    df = fields.impute_resolution_hours(spark, str(data_dir / "sf0.01"))
    laws = {"Critical": (2, 0.5), "High": (8, 2), "Medium": (24, 6)}
    stats = (df.where(F.col("resolution_time_hours").isNotNull())
             .withColumn("tier", F.when(F.col("severity").isin(*laws), F.col("severity")).otherwise("other"))
             .groupBy("tier").agg(F.count("*").alias("n"), F.avg("resolution_time_hours").alias("m"),
                                  F.stddev("resolution_time_hours").alias("s")).collect())
    for r in stats:
        mean, sd = laws.get(r.tier, (72, 12))
        assert abs(r.m - mean) <= 5 * sd / r.n ** 0.5
        if r.n >= 100:
            assert abs(r.s - sd) <= 0.15 * sd
    assert df.where(F.col("status").isin("Resolved", "Closed") != F.col("resolution_time_hours").isNotNull()).count() == 0


def test_dense_ids_by_several_columns(spark):
    from casework.operators.keys import assign_dense_ids_by
    rows = [(f"b{i % 7}", i // 7, i) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, t long, v long")
    ids = assign_dense_ids_by(df, ["g", "t"], "k", start=5, partitions=6)
    got = sorted((r.g, r.t, r.k) for r in ids.collect())
    assert [k for _, _, k in got] == list(range(6, 206))


def test_every_record_is_loaded_or_quarantined_once(spark, odd):
    from casework.jobs import quality
    ctx = JobContext(spark, odd)
    rejected = quality.quarantine_rejects(spark, odd)
    assert rejected.groupBy("kind", "record_seq").count().where("count > 1").count() == 0
    loaded_c = ctx.core.new_customers.select(F.lit("customer").alias("kind"), "record_seq")
    loaded_k = ctx.core.new_complaints.select(F.lit("complaint").alias("kind"), "record_seq")
    loaded = loaded_c.unionByName(loaded_k)
    assert loaded.join(rejected, ["kind", "record_seq"]).count() == 0
    total = ctx.raw.customer_records.count() + ctx.raw.complaint_records.count()
    assert loaded.count() + rejected.count() == total


def test_derived_resolutions(spark, data_dir, work):
    source = str(data_dir / "sf0.01")
    ctx = JobContext(spark, source)
    complaints = ctx.ext.complaints
    got = warehouse.derive_resolutions(spark, source, root=work)
    finished = complaints.where(F.col("status").isin("Resolved", "Closed"))
    assert got.count() == finished.count() == got.select("complaint_id").distinct().count()
    joined = got.join(complaints.select("complaint_id", F.col("resolution_time_hours").alias("h"), "status"),
                      "complaint_id")
    bad = joined.where((F.col("resolver_name") != F.concat(F.lit("Agent_"), (F.col("complaint_id") % 10 + 1).cast("string")))
                       | (F.col("resolution_status") != F.col("status"))
                       | ~F.col("resolution_time_hours").eqNullSafe(F.col("h"))
                       | (F.col("resolution_notes") != "Complaint resolved successfully"))
    assert bad.count() == 0
    n = got.count()
    shares = {r[0]: r[1] / n for r in got.groupBy("customer_satisfaction_score").count().collect()}
    assert set(shares) == {3, 4, 5}
    assert all(abs(v - 1 / 3) <= 0.01 + 3 / n ** 0.5 for v in shares.values())


def test_sampled_resolutions_are_appended(spark, small, work):
    got = warehouse.sample_resolutions(spark, small, root=None)
    assert got.count() == 100
    warehouse.load_core_into(spark, small, work)
    wh = Warehouse(spark, work, CORE_TABLES)
    before = wh.read("complaint_resolutions").count()
    sampled = warehouse.sample_resolutions(spark, small, root=work)
    after = wh.read("complaint_resolutions")
    assert after.count() == before + sampled.count()
    assert after.select("resolution_seq").distinct().count() == after.count()
    again = warehouse.sample_resolutions(spark, small, root=work).collect()
    assert not {r.complaint_id for r in again} & {r.complaint_id for r in sampled.collect()}


def test_stored_ids_are_dense_and_need_no_further_shuffle(spark):
    from casework.operators.keys import store_with_ids

    df = spark.range(0, 3000, 3, 7).select(F.col("id").alias("seq"), (F.col("id") % 2 == 1).alias("odd")).repartition(5)
    rows = store_with_ids(df, "seq", "k", start=10, last=F.col("odd"))
    assert [r.k for r in rows.orderBy("odd", "seq").collect()] == list(range(11, 1011))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "hashpartitioning" not in plan and "rangepartitioning" not in plan


def test_upserted_complaints_are_not_sorted_in_one_task(spark, small):
    from casework.jobs.context import JobContext
    from casework.plans import load, transform

    ctx = JobContext(spark, small)
    customers = load.ext_warehouse_customers(transform.ext_customers(ctx.raw.customer_records, ctx.cfg), ctx.cfg)
    rows, _ = load.upsert_complaints(None, ctx.raw.complaint_records, customers, ctx.sev, ctx.cfg)
    assert "Window" not in rows._jdf.queryExecution().executedPlan().toString()


def test_ext_load_looks_up_customers_without_carrying_texts(spark, small):
    from casework.plans import load, transform

    ctx = JobContext(spark, small)
    plan = load.plan_ext_load_of(transform.ext_customers(ctx.raw.customer_records, ctx.cfg),
                                 transform.ext_complaints(ctx.raw.complaint_records, ctx.sev, ctx.cfg).kept, ctx.cfg)
    read = plan.quarantine.inputFiles()
    assert read and all("complaint_text" not in spark.read.parquet(f).columns for f in read)


def test_ext_load_joins_complaints_with_their_ids_once(spark, small, work, monkeypatch):
    planned = []
    plan_of = load.plan_ext_load_of
    monkeypatch.setattr(load, "plan_ext_load_of", lambda *args: planned.append(plan_of(*args)) or planned[-1])
    warehouse.load_ext(spark, small, root=work)
    for rows in (planned[0].complaints, planned[0].resolutions):
        assert "Join" not in rows._jdf.queryExecution().optimizedPlan().toString()


def test_stored_tables_are_compressed(spark, small, work):
    warehouse.load_core(spark, small, root=work)
    files = [f for name in ("customers", "complaints") for f in spark.read.parquet(f"{work}/{name}").inputFiles()]
    assert files and all(".zstd." in f for f in files)
    assert all(".zstd." in f for f in load.materialize(spark.range(3)).inputFiles())


def test_core_load_and_quarantine_clean_texts_once(spark, small, work, monkeypatch):
    given = []
    plan = load.plan_core_load
    monkeypatch.setattr(load, "plan_core_load", lambda customers, complaints, *args, **named: given.append(complaints) or plan(customers, complaints, *args, **named))
    warehouse.load_core(spark, small, root=work)
    quality.quarantine_rejects(spark, small)
    assert len(given) == 2
    for complaints in given:
        assert "regexp_replace" not in complaints._jdf.queryExecution().optimizedPlan().toString()


def test_analytic_views_find_resolutions_before_customers(spark, small):
    ctx = JobContext(spark, small, text=False)
    for view in (ctx.analytics, ctx.analytics_ext):
        joins = [line for line in view._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Join " in line]
        at = {key: [i for i, line in enumerate(joins) if key in line] for key in ("customer_id", "complaint_uuid")}
        assert min(at["customer_id"]) < min(at["complaint_uuid"])


def test_ext_ids_are_found_from_keys_and_a_flag(spark, small, monkeypatch):
    from casework.plans import load

    stored, store = [], load.store_with_ids
    monkeypatch.setattr(load, "store_with_ids", lambda df, *args, **named: stored.append(df) or store(df, *args, **named))
    JobContext(spark, small).ext
    plan = stored[-1]._jdf.queryExecution().optimizedPlan().toString()
    # Whether a record is whole is known before repeats are gathered, without its text.
    assert plan.index("Window") < plan.index("AS whole") < plan.index("complaint_text", plan.index("AS whole"))
