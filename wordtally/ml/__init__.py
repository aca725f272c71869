"""Models over headline words, built on Spark ML: topics, clusters, vectors."""
