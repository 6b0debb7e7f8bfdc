"""Loads: replacement, CSV fallback, CSV round trips and the audit of a fallback run."""

import os

import pytest

from ledgerwise.plans import jobs
from ledgerwise.sources.extract import read_raw_tables
from ledgerwise.sources.sinks import (
    Destination,
    csv_destination,
    load_with_fallback,
    read_csv_export,
    read_destination,
    write_replace,
)

TEXTS = "id bigint, text string"


def test_second_load_replaces_the_first(spark, tmp_path):
    dest = Destination(path=str(tmp_path / "t"))
    write_replace(spark.createDataFrame([(i, str(i)) for i in range(5)], TEXTS), dest)
    assert write_replace(spark.createDataFrame([(9, "nine")], TEXTS), dest) == 1
    assert [tuple(r) for r in read_destination(spark, dest).collect()] == [(9, "nine")]


def _unwritable(tmp_path, name: str) -> Destination:
    """A destination below a regular file, so every write to it fails."""
    blocker = tmp_path / f"{name}_file"
    blocker.write_text("not a folder")
    return Destination(path=str(blocker / name))


def test_failed_primary_load_exports_both_tables_as_csv(spark, tmp_path):
    dim = spark.createDataFrame([(1, "a"), (2, "b")], TEXTS)
    facts = spark.createDataFrame([(7, "x")], TEXTS)
    folder = str(tmp_path / "fallback")
    outcomes = load_with_fallback(dim, facts, _unwritable(tmp_path, "dim"), Destination(path=str(tmp_path / "f")), folder)
    assert [(o.table_name, o.sink, o.rows_written) for o in outcomes] == [("dim_customers", "csv", 2), ("fct_orders", "csv", 1)]
    assert all(o.error for o in outcomes)
    assert sorted(os.listdir(folder)) == ["clean_customers", "clean_orders"]
    back = read_csv_export(spark, os.path.join(folder, "clean_customers"), dim.schema)
    assert sorted(tuple(r) for r in back.collect()) == [(1, "a"), (2, "b")]


def test_both_sinks_failing_raises(spark, tmp_path):
    dim = spark.createDataFrame([(1, "a")], TEXTS)
    blocked_folder = tmp_path / "csv_file"
    blocked_folder.write_text("not a folder")
    with pytest.raises(Exception):
        load_with_fallback(dim, dim, _unwritable(tmp_path, "dim"), _unwritable(tmp_path, "facts"), str(blocked_folder))


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    rows = [
        (1, ""),
        (2, None),
        (3, "007"),
        (4, "  padded  "),
        (5, 'say "hi"'),
        (6, "a,b"),
        (7, "two\nlines"),
        (8, '""'),
    ]
    df = spark.createDataFrame(rows, TEXTS)
    dest = csv_destination(str(tmp_path), "texts")
    write_replace(df, dest)
    back = read_csv_export(spark, dest.path, df.schema)
    assert sorted(tuple(r) for r in back.collect()) == rows


def test_fallback_run_audits_the_same_counts(spark, data_root, tmp_path):
    tables = read_raw_tables(spark, f"{data_root}/sf0.001")
    normal, _ = jobs.etl_full_refresh(
        tables, Destination(path=str(tmp_path / "d")), Destination(path=str(tmp_path / "f")), str(tmp_path / "c1")
    )
    fallback, outcomes = jobs.etl_full_refresh(
        tables, _unwritable(tmp_path, "d2"), Destination(path=str(tmp_path / "f2")), str(tmp_path / "c2")
    )
    assert {r.sink for r in outcomes.collect()} == {"csv"}
    assert sorted(map(tuple, normal.collect())) == sorted(map(tuple, fallback.collect()))
