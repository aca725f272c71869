"""Word counts per news section from two streams: posts, and section labels that get revised.

The state of the query holds every post's text and latest label.  A stored
table remembers the section under which each post was last counted.  When a
post arrives, or its label changes, the two tell what to add and what to take
back, so a relabelled post moves without reading any stored text again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtally.operators.tokens import kept_tokens
from wordtally.session import checkpoint_root
from wordtally.sinks.batches import newest_rows, read_batches, write_batch
from wordtally.sources.stop_lists import StopWords
from wordtally.streaming.sources import LABEL_SCHEMA, headline_stream

CHANGES_SCHEMA = "section string, word string, cnt bigint"
COUNTED_SCHEMA = "post_id bigint, section string"


def start_section_counts(spark: SparkSession, posts_dir: str, labels_dir: str, stop: StopWords, checkpoint_dir: str,
                         table_dir: str, max_files: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Keep word counts per section current while posts and labels land, whichever comes first.

    Each batch writes its changes of counts to ``table_dir``, replacing those
    of an earlier try; ``read_section_counts`` sums them up.
    """
    checkpoint_root(spark)
    posts = headline_stream(spark, posts_dir, max_files).select(
        "post_id", F.lit(True).alias("landed"), "headline", F.lit(None).cast("timestamp").alias("assigned_at"),
        F.lit(None).cast("string").alias("section"))
    labels = headline_stream(spark, labels_dir, max_files, LABEL_SCHEMA).where("assigned_at IS NOT NULL").select(
        "post_id", F.lit(False).alias("landed"), F.lit(None).cast("string").alias("headline"), "assigned_at", "section")
    latest = posts.unionByName(labels).groupBy("post_id").agg(
        F.max("landed").alias("landed"), F.max("headline").alias("headline"),
        F.max(F.struct("assigned_at", "section"))["section"].alias("section"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        touched = batch.where("landed").select("post_id", "headline", "section").checkpoint(eager=True)
        counted = read_batches(batch.sparkSession, f"{table_dir}/counted", COUNTED_SCHEMA).where(F.col("batch") < batch_id)
        before = newest_rows(counted, ["post_id"]).select("post_id", F.col("section").alias("old"), F.lit(True).alias("known"))
        moved = (touched.join(before, "post_id", "left").where("known IS NULL OR NOT section <=> old").checkpoint(eager=True))
        changes = moved.select("headline", "section", F.lit(1).alias("times")).unionByName(
            moved.where("known").select("headline", F.col("old").alias("section"), F.lit(-1).alias("times")))
        counts = kept_tokens(changes, stop, keep=("section", "times")).groupBy("section", "word").agg(F.sum("times").alias("cnt"))
        write_batch(moved.select("post_id", "section"), f"{table_dir}/counted", batch_id)
        write_batch(counts.where("cnt != 0"), f"{table_dir}/changes", batch_id)

    writer = latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(**trigger) if trigger else writer).foreachBatch(publish).start()


def read_section_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(section, word, cnt)`` as of the last batch; posts without a section count under null."""
    changes = read_batches(spark, f"{table_dir}/changes", CHANGES_SCHEMA)
    return changes.groupBy("section", "word").agg(F.sum("cnt").alias("cnt")).where("cnt != 0")
