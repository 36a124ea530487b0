"""CSV extracts of the source systems.

A field that holds a comma, a double quote or a line break stands in double
quotes, with inner quotes doubled, so a record may span several lines. Files are
read in ranges by many tasks. Whether a range starts inside quotes follows from
the number of quotes in the ranges before it, which is one small number each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlayer.session import checkpoint_dir
from starlayer.sources.delivery import typed_value

RANGE = ["file", "start"]


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``(file, record)``: the text of every record below the header line of the
    file or of each file in the folder ``path``, line breaks included.

    In a range without quotes that starts outside quotes, every line is a record and
    stays where it was read. Only the lines of other ranges are put together.
    """
    checkpoint_dir(spark)
    read = (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(
            "value",
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("line"),
            (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"),
        )
    )
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    quotes = read.groupBy(*RANGE).agg(F.sum("quotes").alias("sum"), F.min("line").alias("first")).checkpoint()
    unclosed = quotes.groupBy("file").agg(F.sum("sum").alias("sum")).where("sum % 2 = 1").select("file").limit(1).collect()
    if unclosed:
        raise ValueError(f"a quote is never closed in {unclosed[0]['file']}")
    ranges = quotes.select("*", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("carried"))
    is_plain = (F.col("sum") == 0) & (F.col("carried") % 2 == 0)
    plain = read.join(F.broadcast(ranges.where(is_plain)), RANGE).where((F.col("start") > 0) | (F.col("line") > F.col("first")))
    carried = ranges.where(~is_plain).select(*RANGE, "carried")
    lines = read.join(F.broadcast(carried.select(*RANGE)), RANGE, "left_semi").checkpoint()

    in_range = Window.partitionBy(*RANGE).orderBy("line")
    earlier = in_range.rowsBetween(Window.unboundedPreceding, -1)
    opens = (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) + F.col("carried")) % 2 == 0
    header = (F.col("start") == 0) & (F.row_number().over(in_range) == 1)
    marked = lines.join(carried, RANGE).select("*", F.when(opens, F.struct("start", "line")).alias("opened"), header.alias("header"))
    # A line belongs to the last record opened before it, perhaps in an earlier range.
    last = marked.groupBy(*RANGE).agg(F.max("opened").alias("last")).select(*RANGE, F.max("last").over(before).alias("open_before"))
    until_here = in_range.rowsBetween(Window.unboundedPreceding, 0)
    placed = marked.withColumn("opened_here", F.max("opened").over(until_here)).join(last, RANGE).select(
        "file", "value", "header", "quotes", "start", "line", F.col("opened").isNotNull().alias("opens"), F.coalesce("opened_here", "open_before").alias("record")
    )
    alone = F.col("opens") & (F.col("quotes") % 2 == 0)
    spanning = (
        placed.where(~alone)
        .groupBy("file", "record")
        .agg(F.array_sort(F.collect_list(F.struct("start", "line", "value"))).alias("lines"), F.max("header").alias("header"))
        .select("file", F.array_join("lines.value", "\n").alias("record"), "header")
    )
    quoted = placed.where(alone).select("file", F.col("value").alias("record"), "header").unionByName(spanning).where(~F.col("header"))
    records = plain.select("file", F.col("value").alias("record")).unionByName(quoted.select("file", "record"))
    return records.select("file", F.regexp_replace("record", r"\r\z", "").alias("record"))


def read_csv_extract(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The records of a CSV extract, bound by position to ``schema``.

    Spaces, accents and line breaks are kept, and empty fields are NULL. A record
    with a wrong number of fields, a quote in the wrong place or a value that
    does not fit its type fails the read.
    """
    pieces = F.split("record", '"', -1)
    last = F.size(pieces) - 1
    # Every second piece stands outside quotes: between fields, or empty between
    # the two halves of a doubled quote. Both are marked by a quote and a letter.
    def mark(piece, i):
        doubled = (piece == "") & (i > 0) & (i < last)
        return F.when(i % 2 == 1, piece).when(doubled, '"q').otherwise(F.replace(piece, F.lit(","), F.lit('"f')))

    def misplaced(piece, i):
        bounded = ((i == 0) | piece.startswith(",")) & ((i == last) | piece.endswith(","))
        return (i % 2 == 0) & (piece != "") & (last > 0) & ~bounded

    whole = F.transform(F.split(F.array_join(F.transform(pieces, mark), ""), '"f', -1), lambda f: F.nullif(F.replace(f, F.lit('"q'), F.lit('"')), F.lit("")))
    ill = F.exists(F.transform(pieces, misplaced), lambda x: x)
    split = csv_records(spark, path).select("file", "record", F.inline(F.array(F.struct(whole.alias("fields"), ill.alias("ill")))))
    typed = [typed_value(F.get("fields", F.lit(i)), f.dataType) for i, f in enumerate(schema.fields)]
    good = ~F.col("ill") & (F.size("fields") == len(schema.fields))
    for _, readable in typed:
        good = good & readable
    failure = F.raise_error(F.concat(F.lit("unreadable record in "), "file", F.lit(": "), F.substring("record", 1, 200)))
    return split.where(F.when(good, True).otherwise(failure.cast("boolean"))).select(*[value.alias(f.name) for (value, _), f in zip(typed, schema.fields)])
