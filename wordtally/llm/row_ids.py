"""Row numbers that stay the same whenever a table of documents is read again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtally.operators.joins import broadcast_if_small
from wordtally.session import materialize

ROWS_PER_FILE = 1 << 33


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_row_ids(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a distinct number per row in the new column ``name``.

    The rows of a Parquet table are known by file and place, so the table is
    used as it lies.  Any other documents are written once, with their numbers.
    """
    plan = docs._jdf.queryExecution().optimizedPlan()
    if plan.getClass().getSimpleName() != "LogicalRelation" or not all(f.endswith(".parquet") for f in docs.inputFiles()):
        return materialize(docs.withColumn(name, F.monotonically_increasing_id()), "numbered-documents")
    file, place = free_name(docs, "_file_"), free_name(docs, "_place_")
    rows = docs.select("*", F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(place))
    files = docs.select(F.col("_metadata.file_path").alias(file)).distinct()
    numbers = files.select(file, ((F.row_number().over(Window.orderBy(file)) - 1) * F.lit(ROWS_PER_FILE)).alias(name))
    return rows.join(broadcast_if_small(numbers), file).withColumn(name, F.col(name) + F.col(place)).drop(file, place)
