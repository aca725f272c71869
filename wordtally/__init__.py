"""wordtally: term-frequency analytics over news headlines on Apache Spark.

The library turns raw headline posts, landed text and CSV files and partial
count tables into word counts and ranked word lists: overall, per year, per
month, per week, per host or per fetch day, as DataFrames or as plain-text
``rank:word,count`` reports.  Every operator is a function from DataFrame to
DataFrame (or Column to Column) built on Spark SQL expressions, so Catalyst
plans the work and the same code runs on a laptop or a large cluster.

Layout:

* ``wordtally.functions``  column expressions: case folding, scrubbing,
  tokenising, year prefixes, host names, UTF-8 decoding, line splitting.
* ``wordtally.sources``    readers for the input tables and landed files.
* ``wordtally.operators``  reusable table operators: posts, tokens, stop
  lists, counts, rankings, pairs, graphs, sketches, time series.
* ``wordtally.sinks``      report and table writers.
* ``wordtally.plans``      the end-to-end jobs, each ``job(spark, data_dir)``.
* ``wordtally.streaming``  Structured Streaming versions of the jobs.
* ``wordtally.ml``         topic models, clustering and word vectors.
"""

__version__ = "0.1.0"
