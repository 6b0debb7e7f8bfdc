"""Every corpus job gives a result for awkward rows and for empty tables."""

import pytest
from pyspark.sql import functions as F

from ledgerwise.llm import (
    dataset_manifest,
    decontamination,
    jaccard_join,
    language_id,
    mixing,
    personal_data,
    quality_model,
    quality_rules,
    repeated_text,
    sharding,
    token_alignment,
    token_output,
    toxicity,
)
from tests.llm.rows import SCHEMA, frame, odd_documents


def _labels(spark, docs):
    odd = (F.col("doc_id") % 2).cast("int")
    return docs.select("doc_id", odd.alias("toxic"), odd.alias("quality"))


REPORTS = {
    "repeated text": lambda s, d: repeated_text.repeated_text_report(d),
    "toxicity": lambda s, d: toxicity.toxicity_report(d, _labels(s, d)),
    "language": lambda s, d: language_id.language_report(d),
    "mixture": lambda s, d: mixing.mixture_report(d),
    "personal data": lambda s, d: personal_data.personal_data_report(d),
    "similar documents": lambda s, d: jaccard_join.near_duplicates(d),
    "tokens": lambda s, d: token_output.token_report(d),
    "quality": lambda s, d: quality_rules.quality_report(d),
    "shards": lambda s, d: sharding.shard_report(d),
    "quality model": lambda s, d: quality_model.quality_scores(d, _labels(s, d)),
    "manifest": lambda s, d: dataset_manifest.manifest_report(d),
    "token alignment": lambda s, d: token_alignment.alignment_report(d),
}
FILTERS = {
    "quality": lambda s, d: quality_rules.keep_good_documents(d),
    "similar documents": lambda s, d: jaccard_join.keep_one_per_group(d),
    "decontamination": lambda s, d: decontamination.drop_leaking_documents(d, d.select("text", F.col("doc_id").alias("item_id")).where("doc_id = 13")),
    "mixture": lambda s, d: mixing.mix_documents(d),
}


@pytest.mark.parametrize("name", REPORTS)
def test_report_has_one_row_for_each_awkward_row(spark, name):
    rows = odd_documents()
    got = REPORTS[name](spark, frame(spark, rows)).collect()
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in got) == sorted((r[0] is None, r[0] or 0) for r in rows)


@pytest.mark.parametrize("name", REPORTS)
def test_report_of_an_empty_table_is_empty(spark, name):
    assert REPORTS[name](spark, spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("name", FILTERS)
def test_filter_keeps_columns_and_accepts_awkward_rows(spark, name):
    docs = frame(spark, odd_documents())
    got = FILTERS[name](spark, docs)
    assert got.columns == docs.columns
    kept = {tuple(r) for r in got.collect()}
    assert kept and kept <= {tuple(r) for r in odd_documents()}
    assert FILTERS[name](spark, spark.createDataFrame([], SCHEMA)).count() == 0
