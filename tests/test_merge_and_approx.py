"""Incremental silver merge, approximate counts and the join's edge cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartflow.functions.clock import utc_instant
from cartflow.operators import cleaning, events, metrics
from cartflow.plans import inputs, jobs
from cartflow.schemas import EVENT_FIELDS, SILVER_SCHEMA
from cartflow.sources.files import overwrite_table, read_table
from tests.compare import normalized_rows

CUTOFF = "2026-03-16 00:00:00"
COLS = EVENT_FIELDS + ["ingestion_timestamp"]


def _rows(df):
    return normalized_rows([tuple(r) for r in df.select(*COLS).collect()])


def test_merge_equals_rebuild_and_is_idempotent(spark, sf01, scratch):
    bronze = inputs.bronze(spark, sf01)
    path = f"{scratch}/silver"
    overwrite_table(cleaning.silver_orders(bronze.where(F.col("ingestion_timestamp") < utc_instant(CUTOFF))), path)
    late = bronze.where(F.col("ingestion_timestamp") >= utc_instant(CUTOFF))
    jobs.silver_merge_job(spark, path, late)
    merged = read_table(spark, path, schema=SILVER_SCHEMA)
    assert _rows(merged) == _rows(cleaning.silver_set(bronze))
    before = normalized_rows([tuple(r) for r in merged.collect()])
    jobs.silver_merge_job(spark, path, late)
    assert normalized_rows([tuple(r) for r in read_table(spark, path).collect()]) == before


def test_approx_counts_within_bounds(spark, sf01):
    silver = inputs.silver(spark, sf01)
    exact = {r.product_id: r.unique_users for r in metrics.product_metrics(silver).collect()}
    approx = {r.product_id: r for r in metrics.approx_product_reach(silver).collect()}
    assert set(approx) == set(exact)
    close = sum(abs(approx[p].approx_unique_users - n) <= max(1, 0.05 * n) for p, n in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(abs(approx[p].approx_unique_users - n) <= 0.15 * n + 1 for p, n in exact.items())
    row = metrics.approx_unique_customers(silver).first()
    users = silver.select("user_id").distinct().count()
    assert abs(row.approx_unique_customers - users) <= max(1, 0.02 * users)
    assert row.silver_rows == silver.count()


def test_join_drops_orphans_and_repeats_headers(spark):
    lines = spark.createDataFrame(
        [(1, 10, 1, 0), (2, 20, 1, 1), (None, 30, 1, 0)],
        "order_id long, product_id long, add_to_cart_order int, reordered int")
    orders = spark.createDataFrame(
        [(1, 7, "prior", 1, 2, 3, float("nan")), (1, 7, "prior", 1, 2, 3, float("nan")),
         (None, 8, "prior", 1, 2, 3, 1.0), (3, 9, "train", 1, 2, 3, 4.0)],
        "order_id long, user_id long, eval_set string, order_number int, order_dow int, "
        "order_hour_of_day int, days_since_prior_order double")
    got = [tuple(r) for r in events.join_order_lines(lines, orders).collect()]
    assert got == [(1, 7, 10, 1, 2, 3, None, 1, 0)] * 2
    orphans = sorted((tuple(r) for r in events.orphan_order_lines(lines, orders).collect()), key=repr)
    assert orphans == sorted([(2, 1), (None, 1)], key=repr)


def test_replay_limit(spark, sf001):
    joined = events.join_order_lines(inputs.lines(spark, sf001), inputs.orders(spark, sf001))
    assert events.first_order_events(joined, 0).count() == joined.count()
    assert events.first_order_events(joined, None).count() == joined.count()
    first = events.first_order_events(joined, 10).collect()
    assert len(first) == 10
    assert [r.order_id for r in first] == sorted(r.order_id for r in first)


def test_cut_off_replay_equals_full_top_k(spark, sf01):
    lines, orders = inputs.lines(spark, sf01), inputs.orders(spark, sf01)
    joined = events.join_order_lines(lines, orders)
    for n in (1, 7, 1000, 20000):
        want = normalized_rows([tuple(r) for r in events.first_order_events(joined, n).collect()])
        got = normalized_rows([tuple(r) for r in events.first_joined_events(lines, orders, n).collect()])
        assert got == want
    assert events.first_joined_events(lines, orders, 10**9).count() == joined.count()


def test_incremental_silver_follows_appends(spark, sf01, scratch):
    bronze = inputs.bronze(spark, sf01)
    bronze_path, silver_path = f"{scratch}/bronze", f"{scratch}/silver"
    cuts = ["2026-03-09 00:00:00", "2026-03-16 00:00:00", "2026-03-23 00:00:00"]
    done = None
    for cut in cuts + [None]:
        part = bronze if cut is None else bronze.where(F.col("ingestion_timestamp") < utc_instant(cut))
        if done is not None:
            part = part.where(F.col("ingestion_timestamp") >= utc_instant(done))
        part.write.mode("append").parquet(bronze_path)
        jobs.silver_incremental_job(spark, bronze_path, silver_path)
        done = cut
    assert _rows(read_table(spark, silver_path)) == _rows(cleaning.silver_set(bronze))
    jobs.silver_incremental_job(spark, bronze_path, silver_path)
    assert read_table(spark, silver_path).count() == cleaning.silver_set(bronze).count()


def test_merge_finishes_an_interrupted_replacement(spark, sf001, scratch):
    import os
    bronze = inputs.bronze(spark, sf001)
    path = f"{scratch}/silver"
    full = cleaning.silver_orders(bronze)
    overwrite_table(full, f"{path}.merging")
    # A replacement that stopped half way: silver holds part of the rows and no marker.
    overwrite_table(full.limit(3), path)
    os.remove(f"{path}/_SUCCESS")
    jobs.silver_merge_job(spark, path, bronze.limit(0))
    assert _rows(read_table(spark, path)) == _rows(cleaning.silver_set(bronze))
    assert not os.path.exists(f"{path}.merging")


def test_incremental_silver_takes_late_rows_with_equal_and_older_stamps(spark, sf001, scratch):
    bronze = inputs.bronze(spark, sf001)
    bronze_path, silver_path = f"{scratch}/bronze", f"{scratch}/silver"
    stamp = bronze.agg(F.max("ingestion_timestamp").alias("t")).first()["t"]
    part = F.pmod(F.xxhash64(*bronze.columns), F.lit(3))
    # The first append holds the newest rows, the second repeats their stamp, the third is older.
    for number in range(3):
        rows = bronze.where(part == number)
        if number < 2:
            rows = rows.withColumn("ingestion_timestamp", F.lit(stamp))
        rows.write.mode("append").parquet(bronze_path)
        jobs.silver_incremental_job(spark, bronze_path, silver_path)
    want = cleaning.silver_set(read_table(spark, bronze_path))
    assert _rows(read_table(spark, silver_path)) == _rows(want)
    assert jobs.silver_incremental_job(spark, bronze_path, silver_path) == want.count()


def test_merge_condition_agrees_with_the_survivor_rule(spark, sf01):
    """A row no other row of its line beats, by the MERGE predicate, is the survivor."""
    bronze = inputs.bronze(spark, sf01).where(cleaning.silver_rule())
    key = ["order_id", "product_id", "add_to_cart_order"]
    a, b = bronze.alias("a"), bronze.alias("b")
    pairs = a.join(b, key).select(
        F.struct(*[F.col(f"a.{c}") if c not in key else F.col(c) for c in bronze.columns]).alias("s"),
        F.struct(*[F.col(f"b.{c}") if c not in key else F.col(c) for c in bronze.columns]).alias("t"),
    )
    t_beats_s = F.expr(f"{cleaning.survivor_key_sql('t')} < {cleaning.survivor_key_sql('s')}")
    beaten = pairs.groupBy("s").agg(F.max(t_beats_s.cast("int")).alias("beaten"))
    survivors = beaten.where("beaten = 0").select("s.*").dropDuplicates()
    assert _rows(survivors) == _rows(cleaning.silver_set(bronze))


def test_merge_statement_shape():
    stmt = cleaning.merge_statement("delta.`/lake/silver`", "cands")
    assert stmt.startswith("MERGE INTO delta.`/lake/silver` AS t USING cands AS s ON t.order_id = s.order_id")
    assert "WHEN MATCHED AND named_struct('user_id_missing', s.user_id IS NULL" in stmt
    assert stmt.endswith("THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *")


def test_incremental_silver_over_date_partitioned_bronze(spark, sf001, scratch):
    from cartflow.sources.topic import stream_topic
    from cartflow.streaming.ingest import drain, start_bronze_ingest
    messages = inputs.messages(spark, sf001)
    landing, bronze_path, silver_path = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/silver"
    messages.where(F.col("timestamp") < utc_instant(CUTOFF)).write.parquet(landing)

    def ingest():
        drain(start_bronze_ingest(stream_topic(spark, landing), bronze_path, f"{scratch}/ckpt",
                                  available_now=True, partition_by_date=True))
        jobs.silver_incremental_job(spark, bronze_path, silver_path)

    ingest()
    messages.where(F.col("timestamp") >= utc_instant(CUTOFF)).write.mode("append").parquet(landing)
    ingest()
    bronze = read_table(spark, bronze_path)
    assert "ingestion_date" in bronze.columns and bronze.count() == messages.count()
    want = cleaning.silver_set(bronze.drop("ingestion_date"))
    assert _rows(read_table(spark, silver_path)) == _rows(want)
    plan = jobs.read_table(spark, bronze_path).where(F.col("ingestion_date") >= F.lit("2026-03-16"))
    assert "PartitionFilters: [isnotnull(ingestion_date" in plan._jdf.queryExecution().executedPlan().toString()
