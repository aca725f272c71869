"""Single files too large for one task: numbered lines and quoted CSV records.

Spark reads such a file in byte ranges.  What a line needs to know about the
text before it (how many lines there were, whether a quote is open) is counted
inside each range and added up over the ranges, one short row each.

Whether a range begins inside quotes is only known from all ranges before it.
Each range therefore counts its records for both cases, and the parity of the
earlier quotes chooses between the two counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.functions.binary import BOM
from wordtally.operators.joins import broadcast_if_small
from wordtally.session import materialize, ship_by_value

ship_by_value(__name__)

PLACE = ["path", "range"]
# A field with the comma before it; quoted fields may hold anything, with quotes doubled.
CSV_FIELD = r'(?s),("(?:[^"]++|"")*+"|[^,]*+)'


def _ranges(spark: SparkSession, paths, line_sep: str | None = None) -> DataFrame:
    """``(path, range, value)``: the lines of text files and the byte at which their range starts."""
    reader = spark.read.option("lineSep", line_sep) if line_sep else spark.read
    return reader.text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("range"), "value")


def _before(column) -> Column:
    """Sum of ``column`` over the earlier ranges of the same file."""
    earlier = Window.partitionBy("path").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(earlier), F.lit(0))


def numbered_lines(spark: SparkSession, paths) -> DataFrame:
    """``(path, line_no, line)`` for every line of text files, however Spark splits them.

    Lines end at LF, CRLF or a lone CR.  Invalid UTF-8 becomes U+FFFD and a
    byte-order mark at the start of a file is dropped.
    """
    lines = materialize(_ranges(spark, paths).withColumn("row", F.monotonically_increasing_id()), "lines")
    ranges = lines.groupBy(*PLACE).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    offsets = ranges.select(*PLACE, (_before("n") - F.col("first") + 1).alias("offset"))
    text = F.make_valid_utf8("value")
    number = F.col("row") + F.col("offset")
    return lines.join(broadcast_if_small(offsets), PLACE).select("path", number.alias("line_no"), F.when(
        (number == 1) & F.startswith(text, F.lit(BOM)), F.substr(text, F.lit(2))).otherwise(text).alias("line"))


def _count_in_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds what each range holds up to a line: quotes, line breaks, and records for both quote states."""
    last, held = None, np.zeros(4, dtype=np.int64)
    for batch in batches:
        path, start, value = batch.columns
        if not batch.num_rows:
            continue
        ends_in_cr = pc.ends_with(value, pattern=b"\r").to_numpy(zero_copy_only=False).astype(np.int64)
        quotes = pc.count_substring(value, pattern=b'"').to_numpy(zero_copy_only=False).astype(np.int64)
        breaks = pc.count_substring(value, pattern=b"\r").to_numpy(zero_copy_only=False) - ends_in_cr + 1
        filled = pc.binary_length(value).to_numpy(zero_copy_only=False) > ends_in_cr
        place, names = start.to_numpy(), pc.dictionary_encode(path).indices.to_numpy()
        edges = np.flatnonzero((place[1:] != place[:-1]) | (names[1:] != names[:-1])) + 1
        counts = np.zeros((batch.num_rows, 4), dtype=np.int64)
        for low, high in zip([0, *edges], [*edges, batch.num_rows]):
            here = (path[int(low)].as_py(), int(place[low]))
            held = held if here == last else np.zeros(4, dtype=np.int64)
            last, part = here, slice(low, high)
            counts[part, 0] = held[0] + np.cumsum(quotes[part])
            counts[part, 1] = held[1] + np.cumsum(breaks[part])
            open_quote = (counts[part, 0] - quotes[part]) % 2
            counts[part, 2] = held[2] + np.cumsum(filled[part] & (open_quote == 0))
            counts[part, 3] = held[3] + np.cumsum(filled[part] & (open_quote == 1))
            held = counts[high - 1]
        yield pa.RecordBatch.from_arrays(
            [path, start, value, pa.array(quotes), pa.array(breaks), pa.array(filled), *map(pa.array, counts.T.copy())],
            ["path", "range", "value", "own_quotes", "own_breaks", "filled", "quotes", "breaks", "even", "odd"])


def csv_fields(record: Column) -> Column:
    """The fields of one CSV record, without quotes; doubled quotes become single ones."""
    found = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CSV_FIELD), F.lit(1))
    return F.transform(found, lambda f: F.when(
        f.startswith('"'), F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def large_csv_records(spark: SparkSession, paths) -> DataFrame:
    """``(path, record_no, line_no, fields)`` for every record after the header of CSV files.

    Records end at LF or CRLF outside quotes; empty ones are skipped.  Quoted
    fields keep their commas, quotes and line breaks as they are.
    ``line_no`` is the physical line on which a record starts; lines end at
    LF, CRLF or a lone CR, inside quotes too.  Only records that span lines
    are shuffled.
    """
    schema = ("path string, range long, value binary, own_quotes long, own_breaks long, filled boolean, "
              "quotes long, breaks long, even long, odd long")
    lines = materialize(_ranges(spark, paths, "\n").withColumn("value", F.col("value").cast("binary"))
                        .mapInArrow(_count_in_ranges, schema), "csv-lines")
    totals = lines.groupBy(*PLACE).agg(*[F.max(c).alias(c) for c in ("quotes", "breaks", "even", "odd")])
    offsets = (totals.select(*PLACE, _before("quotes").alias("quotes_before"), _before("breaks").alias("breaks_before"), "even", "odd")
               .withColumn("inside", F.col("quotes_before") % 2 == 1)
               .select(*PLACE, "inside", "breaks_before", _before(F.when(F.col("inside"), F.col("odd")).otherwise(F.col("even")))
                       .alias("records_before")))
    quotes = F.col("quotes") + F.col("inside").cast("int")
    placed = lines.join(broadcast_if_small(offsets), PLACE).select(
        "path", (F.col("records_before") + F.when(F.col("inside"), F.col("odd")).otherwise(F.col("even"))).alias("record"),
        (F.col("breaks_before") + F.col("breaks") - F.col("own_breaks") + 1).alias("line_no"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("value"),
        ((quotes - F.col("own_quotes")) % 2 == 0).alias("opens"), (quotes % 2 == 0).alias("closes"), "filled")
    whole = placed.where("opens AND closes AND filled").select("path", "record", "line_no", "value")
    split = (placed.where("NOT (opens AND closes)").groupBy("path", "record")
             .agg(F.array_sort(F.collect_list(F.struct("line_no", "value"))).alias("parts"))
             .select("path", "record", F.get("parts", F.lit(0))["line_no"].alias("line_no"), F.array_join("parts.value", "\n").alias("value")))
    return whole.unionByName(split).where("record > 1").select(
        "path", (F.col("record") - 1).alias("record_no"), "line_no", csv_fields(F.regexp_replace("value", r"\r\z", "")).alias("fields"))
