"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's documents:

1. quality rules drop documents that are too short, repetitive or noisy;
2. of every group of near-duplicates one document stays;
3. secrets are replaced by a fixed mark;
4. documents are repeated, cut or left out so that the sources meet their targets;
5. the documents become token sequences of fixed length with little waste.

All stages but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtally.llm.mixing import resample_documents
from wordtally.llm.packing import pack_documents
from wordtally.llm.quality_rules import keep_good_documents
from wordtally.llm.secrets import redact_secrets
from wordtally.llm.simhash import drop_near_duplicates
from wordtally.session import materialize
from wordtally.sources.tables import read_table

STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", resample_documents),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
