"""Which hosts repeat whose headlines, how often and how fast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.text import normalize_host
from wordtally.sources.headlines import read_posts

MICROS_PER_HOUR = 3_600_000_000

REPOST_FLOW_BETWEEN_HOSTS_SQL = """
WITH posts AS (
    SELECT DISTINCT post_id, headline, fetched_at,
           regexp_replace(translate(source_host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                          '^www[.]', '') AS host
    FROM headlines WHERE source_host IS NOT NULL AND headline <> ''),
traced AS (
    SELECT *, first_value(host) OVER w AS from_host, first_value(fetched_at) OVER w AS since
    FROM posts WINDOW w AS (PARTITION BY headline ORDER BY fetched_at, post_id))
SELECT from_host, host AS to_host, count(*) AS reposts,
       avg((epoch_us(fetched_at) - epoch_us(since)) / 3600000000.0) AS avg_delay_hours
FROM traced WHERE host <> from_host GROUP BY ALL
"""


def repost_flow_between_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(from_host, to_host, reposts, avg_delay_hours)``.

    A text starts with its earliest post, and each post of it on another host
    is one repost.  Posts are summed up by text and host first, so a text
    that everyone repeats is one row per host when its origin is joined.
    """
    posts = read_posts(spark, data_dir, ["headline", "source_host", "fetched_at"],
                       where=F.col("source_host").isNotNull() & (F.col("headline") != ""))
    micros = F.unix_micros("fetched_at")
    texts = posts.withColumn("host", normalize_host("source_host")).groupBy("headline", "host").agg(
        F.count("*").alias("posts"), F.count("fetched_at").alias("timed"),
        F.sum(micros.cast("decimal(20,0)")).alias("fetched"),
        F.min(F.struct(F.col("fetched_at").isNull().alias("untimed"), micros.alias("since"), "post_id",
                       F.col("host").alias("from_host"))).alias("first"))
    origins = texts.groupBy("headline").agg(F.min("first").alias("origin")).select("headline", "origin.*")
    delay = F.col("fetched") - F.col("timed") * F.col("since").cast("decimal(20,0)")
    return (texts.drop("first").join(origins, "headline").where("host != from_host")
            .groupBy("from_host", F.col("host").alias("to_host"))
            .agg(F.sum("posts").alias("reposts"),
                 (F.sum(delay).cast("double") / F.sum("timed") / MICROS_PER_HOUR).alias("avg_delay_hours")))
