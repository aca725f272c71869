"""The whole pipeline over a small folder of documents, stage by stage."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wordtally.llm.quality_rules import keep_good_documents
from wordtally.session import materialize

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")

# A made-up credential.
SECRET = "password = hunter2hunter2"


@pytest.fixture()
def folder(spark, sf_dir, scratch_dir):
    """The documents of a small corpus, with a copy, a short text, a secret, a null text and a column of its own."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    good = keep_good_documents(spark, docs, sf_dir).orderBy(F.length("text").desc(), "doc_id").limit(1)
    copy = good.withColumn("doc_id", F.lit(10_000_001).cast("long"))
    backwards = F.concat_ws(" ", F.reverse(F.split("text", " ")))  # the same words, yet no near-duplicate
    secret = good.withColumn("doc_id", F.lit(10_000_002).cast("long")).withColumn(
        "text", F.concat(backwards, F.lit(f"\n{SECRET}\n")))
    short = good.withColumn("doc_id", F.lit(10_000_003).cast("long")).withColumn("text", F.lit("too short"))
    empty = good.withColumn("doc_id", F.lit(10_000_004).cast("long")).withColumn("text", F.lit(None).cast("string"))
    rows = docs
    for extra in (copy, secret, short, empty):
        rows = rows.unionByName(extra)
    rows.withColumn("_row_number_", F.lit("kept")).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.read.parquet(f"{sf_dir}/labels.parquet").write.parquet(f"{scratch_dir}/labels.parquet")
    return scratch_dir, good.first().doc_id


def test_every_stage_takes_effect(spark, folder):
    data_dir, original = folder
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir), "stage")
        seen[name] = docs
        if name != "packing":
            assert docs.columns == columns
            assert docs.where("_row_number_ = 'kept'").count() == docs.count()
    ids = {name: {r.doc_id for r in seen[name].select("doc_id").collect()} for name in list(seen)[:4]}
    assert original in ids["quality rules"] and not {10_000_003, 10_000_004} & ids["quality rules"]
    assert {original, 10_000_001} <= ids["quality rules"] and 10_000_001 not in ids["near-duplicates"]
    assert ids["secrets"] == ids["near-duplicates"] >= ids["source mix"]
    assert seen["near-duplicates"].where(F.col("text").contains(SECRET)).count() == 1
    assert seen["secrets"].where(F.col("text").contains("hunter2hunter2")).count() == 0
    assert seen["packing"].count() > 0


def test_run_applies_all_stages(spark, sf_dir):
    assert corpus_pipeline.run(spark, sf_dir).count() > 0
