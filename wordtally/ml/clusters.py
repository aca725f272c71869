"""Clusters of headlines by their TF-IDF word vectors (k-means)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizer, Normalizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.ml.documents import post_documents, vocabulary_size
from wordtally.plans.corpus import DEFAULT_STOP_LIST


def headline_clusters(spark: SparkSession, data_dir: str, clusters: int = 10, top_words: int = 10,
                      stop_list=DEFAULT_STOP_LIST, seed: int = 7) -> DataFrame:
    """``(cluster, size, rank, word, weight)``: cluster sizes and their leading words.

    Posts become length-normalised TF-IDF vectors and are clustered with
    k-means.  A cluster's leading words are those with the largest summed
    TF-IDF weight over its posts, computed from the token rows, so no step
    gathers a cluster in one place.
    """
    docs = post_documents(spark, data_dir, stop_list).where(F.size("words") > 0).checkpoint(eager=True)
    pipeline = Pipeline(stages=[
        CountVectorizer(inputCol="words", outputCol="tf", minDF=2, vocabSize=vocabulary_size(docs)),
        IDF(inputCol="tf", outputCol="tfidf"),
        Normalizer(inputCol="tfidf", outputCol="features"),
        KMeans(k=clusters, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    assigned = pipeline.fit(docs).transform(docs).select("post_id", "cluster", "words")
    n_docs = docs.count()
    tokens = assigned.select("post_id", "cluster", F.explode("words").alias("word"))
    tf = tokens.groupBy("post_id", "cluster", "word").agg(F.count(F.lit(1)).alias("tf"))
    df = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log((F.lit(n_docs) + 1) / (F.col("df") + 1))
    summed = tf.groupBy("cluster", "word").agg(F.sum("tf").alias("tf"))
    weights = summed.join(df, "word").select("cluster", "word", (F.col("tf") * idf).alias("weight"))
    order = Window.partitionBy("cluster").orderBy(F.col("weight").desc(), F.col("word").asc())
    leading = (weights.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= top_words)
               .select("cluster", F.col("_rn").cast("long").alias("rank"), "word", "weight"))
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return leading.join(sizes, "cluster").select("cluster", "size", "rank", "word", "weight")
