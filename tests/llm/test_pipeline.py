"""The corpus pipeline, stage by stage, on awkward, repeated and missing rows."""

import pytest

import corpus_pipeline
from tests.llm.rows import SCHEMA, frame, odd_documents, words


def _run(spark, tmp_path, rows, items):
    """Rows after each stage, by its name."""
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    docs, out = spark.read.schema(SCHEMA).parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        out[name] = docs.collect()
    return out


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    clean = [(100 + k, words(100 + k, 80), "aa", "s1", 1, "", 0) for k in range(30)]
    item = words(7, 40)
    copies = [(200 + k, words(150, 80), "aa", "s2", 1, "", 0) for k in range(5)]
    leak = (300, f"{words(151, 60)} {item} {words(152, 60)}", "aa", "s1", 1, "", 0)
    junk = (301, words(153, 60).replace(" ", "$$$ "), "aa", "s1", 1, "", 0)
    out = _run(spark, tmp_path, [*clean, *copies, *copies[:2], leak, junk, *odd_documents()], [(1, item)])
    ids = {name: [r.doc_id for r in rows] for name, rows in out.items()}
    wanted = {row[0] for row in clean}
    assert all(wanted <= set(ids[name]) for name in ("quality rules", "near copies", "benchmark decontamination"))
    assert 301 not in ids["quality rules"] and {200, 204, 300} <= set(ids["quality rules"])
    # Rows that repeat an id stay together.
    assert {d for d in ids["near copies"] if d is not None and 200 <= d < 300} == {200}
    assert 300 in ids["near copies"] and 300 not in ids["benchmark decontamination"]
    assert sorted(map(str, ids["token ids"])) == sorted(map(str, ids["source mixture"]))


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None, None, None)] * 3])
def test_nothing_in_gives_nothing_out(spark, tmp_path, rows):
    assert not any(_run(spark, tmp_path, rows, []).values())
