"""Row numbers of written tables and of other documents."""

from pyspark.sql import functions as F

from wordtally.llm.row_ids import with_row_ids
from wordtally.session import materialize


def test_numbers_are_distinct_and_stay(spark):
    docs = spark.range(1000).select("id", F.lit("x").alias("_file_"), F.lit("x").alias("text")).repartition(3)
    stored = materialize(docs, "documents")
    for table in (stored, docs, stored.unionByName(stored), stored.where("id > 5")):
        numbered = with_row_ids(table, "n")
        assert numbered.columns == [*table.columns, "n"]
        known = dict(numbered.select("n", "id").collect())
        assert len(known) == table.count() == len(numbered.collect())
        assert dict(numbered.repartition(5).select("n", "id").collect()) == known
    assert with_row_ids(stored, "n").inputFiles() == stored.inputFiles()
    assert with_row_ids(docs.limit(0), "n").count() == 0
