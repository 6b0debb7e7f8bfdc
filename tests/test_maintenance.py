"""Jobs that keep tables up to date, replace them or report on them, and the graph helper below them."""

import logging
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerwise import runs
from ledgerwise.operators import components
from ledgerwise.operators.joins import skew_safe_join
from ledgerwise.operators.ranking import global_position
from ledgerwise.plans import incremental, jobs
from ledgerwise.session import new_location
from ledgerwise.sources.extract import SourceNotFound, extract_table, read_raw_tables
from ledgerwise.sources.keyed_table import VersionedTable
from ledgerwise.sources.schemas import SchemaMismatch
from ledgerwise.sources.sinks import Destination, write_replace
from ledgerwise.streaming import jobs as streams
from ledgerwise.sources.batch_log import BatchLog


def test_a_long_chain_is_one_component_in_few_rounds(spark, monkeypatch):
    rounds = []
    counted = components._state
    monkeypatch.setattr(components, "_state", lambda edges: rounds.append(1) or counted(edges))
    chain = [(k, k + 1) for k in range(1, 300)]
    edges = spark.createDataFrame([*chain, (900, 901), (700, 700), (None, 3)], "src long, dst long")
    got = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert got == dict.fromkeys(range(1, 301), 1) | {900: 900, 901: 900, 700: 700}
    assert len(rounds) < 20


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_positions_do_not_depend_on_shared_shuffles(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = spark.range(20_000).select(F.xxhash64("id").alias("h"))
        ranked = global_position(rows, [F.col("h")]).orderBy("h").collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert [r.position for r in ranked] == list(range(1, 20_001))


def test_rewriting_partitions_leaves_no_old_ones(spark):
    path = new_location(spark, "test")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for values in ([1, 2], [2, 3]):
            df = spark.createDataFrame([(v, v) for v in values], "part int, v int")
            write_replace(df, Destination(path=path), ["part"])
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert sorted(r.part for r in spark.read.parquet(path).collect()) == [2, 3]


def test_export_reports_and_replaces_only_its_months(spark):
    path = new_location(spark, "test")
    schema = "order_id long, order_date string, usd_amount double"
    first = spark.createDataFrame([(1, "2023-01-05", 5.0), (2, "2023-02-05", 6.0), (3, None, 7.0)], schema)
    again = spark.createDataFrame([(4, "2023-02-09", 8.0), (5, "2023-02-10", 1.0)], schema)
    jobs.export_fct_by_month(spark, first, path)
    report = jobs.export_fct_by_month(spark, again, path).collect()
    assert [tuple(r) for r in report] == [("2023-02", 2, 9.0)]
    assert sorted(r.order_id for r in spark.read.parquet(path).collect()) == [1, 3, 4, 5]


def _records(spark, rows):
    # Customers made up for the test: (id, email, extraction day).
    df = spark.createDataFrame(rows, "customer_id long, email string, day string")
    return df.select(
        "customer_id",
        F.lit("N").alias("full_name"),
        "email",
        F.lit("1").alias("phone"),
        F.lit("2020-01-01").alias("signup_date"),
        F.to_timestamp("day").alias("ingested_at"),
    )


def test_history_closes_intervals_and_takes_late_records(spark):
    table = incremental.history_table(spark, new_location(spark, "test"))
    batches = [
        [(1, "a", "2022-01-01"), (2, "x", "2022-01-01")],
        [(1, "c", "2022-03-01")],
        [(1, "b", "2022-02-01"), (1, "c", "2022-03-01")],
    ]
    for rerun in range(2):
        for version, rows in enumerate(batches):
            table.merge(incremental.history_rows(_records(spark, rows)), version)
        got = table.read(2).orderBy("customer_id", "valid_from").collect()
        assert [(r.email, r.valid_to and r.valid_to.month, r.is_current) for r in got] == [
            ("a", 2, False), ("b", 3, False), ("c", None, True), ("x", None, True)
        ], rerun


def test_upsert_returns_the_version_it_merged(spark):
    table = incremental.customer_table(spark, new_location(spark, "test"))
    rows = [(k, "e", f"2022-0{1 + k % 9}-01") for k in range(20)]
    incremental.upsert_dim_customers(_records(spark, rows), table, "2022-03-01", batches=4)
    more = [*rows, *((k, "e", "2022-09-02") for k in range(20, 30))]
    assert incremental.upsert_dim_customers(_records(spark, more), table, "2022-03-01", batches=2).count() == 30


def test_a_merge_leaves_earlier_files_alone_and_any_batching_gives_the_same_table(spark):
    def latest(rows):
        return rows.groupBy("k").agg(F.max("v").alias("v"))

    def files(table, version):
        return {(p.name, p.stat().st_mtime_ns) for p in Path(table.path(version).removeprefix("file:")).iterdir()}

    rows = [(k % 7, k) for k in range(40)]
    for size in (3, 8, 40):
        table = VersionedTable(spark, new_location(spark, "test"), latest, fold_every=4)
        parts = [rows[at : at + size] for at in range(0, len(rows), size)]
        for version, part in enumerate(parts):
            before = files(table, version - 1) if version else None
            table.merge(spark.createDataFrame(part, "k long, v long"), version)
            assert version == 0 or files(table, version - 1) == before
            if version % 4:
                assert spark.read.parquet(table.path(version)).count() == len({k for k, _ in part})
        # A merge that stopped before its success marker does not count, and its rerun gives the same table.
        last = len(parts) - 1
        Path(f"{table.path(last).removeprefix('file:')}/_SUCCESS").unlink()
        assert table.committed_versions() == list(range(last))
        table.merge(spark.createDataFrame(parts[last], "k long, v long"), last)
        assert {tuple(r) for r in table.read().collect()} == set(dict(rows).items())


def test_a_hot_key_is_spread_over_as_many_tasks_as_the_shuffle_has(spark):
    large = spark.range(4000).select("id", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("k"))
    other = spark.createDataFrame([(0, "hot"), (3, "cold")], "k long, name string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "11")
    try:
        joined = skew_safe_join(large, other, "k")
        plan = joined._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert "pmod(xxhash64(id" in plan and ", 11)" in plan
    assert {(r.name, r["count"]) for r in joined.groupBy("name").count().collect()} == {("hot", 2000), ("cold", 1), (None, 1999)}


@pytest.fixture
def broken_source(spark, data_root):
    """The small tables with one column missing and one of another type."""
    folder = new_location(spark, "test")
    source = f"{data_root}/sf0.001"
    spark.read.parquet(f"{source}/raw_customers.parquet").drop("phone").write.parquet(f"{folder}/raw_customers.parquet")
    orders = spark.read.parquet(f"{source}/raw_orders.parquet")
    orders.withColumn("total_amount", F.col("total_amount").cast("string")).write.parquet(f"{folder}/raw_orders.parquet")
    spark.read.parquet(f"{source}/exchange_rates.parquet").write.parquet(f"{folder}/exchange_rates.parquet")
    return folder


def test_schema_verdicts_name_missing_and_mistyped_columns(spark, broken_source):
    rows = runs.validate_raw_schemas(spark, broken_source).collect()
    assert len(rows) == 14
    assert {(r.column_name, r.found_type) for r in rows if not r.ok} == {("phone", None), ("total_amount", "string")}


def test_reading_fails_at_once_on_a_bad_source(spark, broken_source):
    for table in ("raw_customers", "raw_orders"):
        with pytest.raises(SchemaMismatch):
            extract_table(spark, f"{broken_source}/{table}.parquet", table)
    with pytest.raises(SourceNotFound):
        read_raw_tables(spark, f"{broken_source}/nowhere")


def test_refresh_writes_where_it_is_told_and_warns_on_fallback(spark, data_root, caplog):
    source, out = f"{data_root}/sf0.001", new_location(spark, "test")
    audit = {r.table_name: r.rows_out for r in runs.etl_full_refresh(spark, source, out).collect()}
    assert spark.read.parquet(f"{out}/dim_customers").count() == audit["dim_customers"]
    blocked = f"{out}/dim_customers/_SUCCESS"  # a file, so nothing can be written below it
    with caplog.at_level(logging.WARNING):
        again = {r.table_name: r.rows_out for r in runs.etl_full_refresh(spark, source, blocked, f"{out}/csv").collect()}
    assert again == audit and "written as CSV" in caplog.text
    assert spark.read.option("header", True).csv(f"{out}/csv/clean_orders").columns[0] == "order_id"


def test_first_extractions_count_whatever_order_rows_land_in(spark):
    landing, log_dir = new_location(spark, "test"), new_location(spark, "test")
    rows = [(1, "2023-01-02 10:00:00"), (1, "2023-01-01 10:00:00"), (2, "2023-01-02 11:00:00"), (1, "2023-01-01 10:00:00")]
    orders = spark.createDataFrame(rows, "order_id long, at string").select(
        "order_id",
        F.lit(1).cast("long").alias("customer_id"),
        F.lit("2023-01-01").alias("order_date"),
        F.lit(5.0).alias("total_amount"),
        F.lit("USD").alias("currency"),
        F.lit("PENDING").alias("status"),
        F.to_timestamp("at").alias("ingested_at"),
    )
    orders.coalesce(1).write.parquet(f"{landing}/a")
    rates = spark.createDataFrame([], "currency string, rate_to_usd double, date string")
    defects = BatchLog(spark, f"{log_dir}/defects", streams.DQ_PARTIAL_SCHEMA)
    firsts = streams.first_seen_table(spark, f"{log_dir}/firsts")
    streams.start_dq_counts(spark, f"{landing}/*", rates, defects, f"{log_dir}/c1").awaitTermination()
    streams.start_first_occurrences(spark, f"{landing}/*", firsts, f"{log_dir}/c2").awaitTermination()
    got = {str(r.ingest_day): (r.rows, r.repeated_rows) for r in streams.dq_counts_from_logs(defects, firsts).collect()}
    assert got == {"2023-01-01": (2, 1), "2023-01-02": (2, 1)}
