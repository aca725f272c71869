"""Document operators on empty tables and on tables whose other columns have names they use themselves."""

import pytest

from wordtally.llm.mixing import resample_documents
from wordtally.llm.secrets import redact_secrets
from wordtally.llm.simhash import drop_near_duplicates
from wordtally.llm.suffix_dedup import remove_repeated_text

EXTRA = ["id", "row", "size", "taken", "spans", "start", "kept", "fingerprint", "component_id"]


@pytest.mark.parametrize("stage", [drop_near_duplicates, redact_secrets, resample_documents])
def test_stages_keep_foreign_columns(spark, stage):
    kinds = "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in EXTRA)
    rows = [(i, f"some words of text number {i} " * 9, "a", *EXTRA) for i in range(6)] + [(None,) * (3 + len(EXTRA))]
    docs = spark.createDataFrame(rows, kinds)
    made = stage(spark, docs, "")
    assert made.columns == docs.columns
    found = made.collect()
    assert found and {tuple(r) for r in found} <= set(rows)
    assert stage(spark, docs.limit(0), "").count() == 0


def test_repeated_text_of_no_documents(spark):
    assert remove_repeated_text(spark.createDataFrame([], "doc_id long, text string, row long, id long")).count() == 0
