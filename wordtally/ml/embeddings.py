"""Word vectors learned from headline contexts (word2vec)."""

from __future__ import annotations

from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.ml.documents import post_documents
from wordtally.plans.corpus import DEFAULT_STOP_LIST


def fit_word_vectors(spark: SparkSession, data_dir: str, size: int = 50, min_count: int = 5,
                     window: int = 5, stop_list=DEFAULT_STOP_LIST, seed: int = 7) -> Word2VecModel:
    """A word2vec model over each post's kept words, in headline order."""
    docs = post_documents(spark, data_dir, stop_list).where(F.size("words") > 1)
    return Word2Vec(vectorSize=size, minCount=min_count, windowSize=window, seed=seed,
                    numPartitions=spark.sparkContext.defaultParallelism,
                    inputCol="words", outputCol="vector").fit(docs)


def word_embeddings(spark: SparkSession, data_dir: str, size: int = 50, min_count: int = 5,
                    stop_list=DEFAULT_STOP_LIST) -> DataFrame:
    """``(word, vector)``: a vector for every word seen at least ``min_count`` times."""
    model = fit_word_vectors(spark, data_dir, size, min_count, stop_list=stop_list)
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def nearest_words(model: Word2VecModel, word: str, n: int = 5) -> DataFrame:
    """``(word, similarity)``: the ``n`` words whose vectors are closest (cosine) to ``word``'s."""
    return model.findSynonyms(word, n)
