"""Sharding by a k-d tree over document metadata.

All documents start in one cell. Each round splits every cell that still
stands for several shards at the weighted median of its widest dimension,
for all cells at once. A cell's bytes are summed in a histogram along that dimension,
and once more within the bin the median falls in, so a round gathers a number
of rows bounded by shards and bins, however many documents there are.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlayer.session import checkpoint_dir

BINS = 4096
ROW_OVERHEAD = 16
# Equal texts stay together unless they fill more than this part of a shard.
WHOLE_GROUP_SHARE = 0.02
NUMBERING_PARTS = 64


def _split(rows: DataFrame, dimensions: list[str]) -> DataFrame:
    """One round: every cell of several shards becomes two."""
    ranges = rows.groupBy("cell").agg(*[(F.max(d) - F.min(d)).alias(d) for d in dimensions])
    widest = F.greatest(*[F.col(d) for d in dimensions])
    pick = F.coalesce(*[F.when(F.col(d) == widest, F.lit(i)) for i, d in enumerate(dimensions)])
    # One row per cell: at most as many as there are shards.
    rows = rows.join(F.broadcast(ranges.select("cell", pick.alias("dimension"))), "cell").withColumn(
        "at", F.array(*dimensions)[F.col("dimension")]
    )
    shards = F.col("to_shard") - F.col("from_shard")
    share = F.floor(shards / 2) / shards
    open_rows = rows.where(shards > 1)
    total = open_rows.groupBy("cell").agg(F.sum("size").alias("total"))
    open_rows = open_rows.join(F.broadcast(total), "cell").withColumn("wanted", F.col("total") * share)
    wanted = F.broadcast(open_rows.groupBy("cell").agg(F.first("wanted").alias("wanted")))
    first = _histogram(open_rows, F.col("at")).join(wanted, "cell")
    coarse = _reached(first, F.lit(0)).select("cell", F.col("bin").alias("cut"), "before", "wanted")
    inner = open_rows.drop("wanted").join(F.broadcast(coarse), "cell").where(F.col("at") == F.col("cut"))
    second = _histogram(inner, F.col("tie")).join(F.broadcast(coarse), "cell")
    fine = _reached(second, F.col("before")).select("cell", "cut", F.col("bin").alias("tie_cut"))
    middle = F.col("from_shard") + F.floor(shards / 2).cast("int")
    low = F.struct("at", "tie") < F.struct(F.col("cut").alias("at"), F.col("tie_cut").alias("tie"))
    cut = rows.join(F.broadcast(fine), "cell", "left")
    return cut.select(
        *[c for c in rows.columns if c not in ("cell", "from_shard", "to_shard", "dimension", "at")],
        F.when(F.col("cut").isNull() | low, F.col("from_shard")).otherwise(middle).alias("from_shard"),
        F.when(F.col("cut").isNotNull() & low, middle).otherwise(F.col("to_shard")).alias("to_shard"),
    ).withColumn("cell", F.col("from_shard"))


def _histogram(rows: DataFrame, position: Column) -> DataFrame:
    return rows.groupBy("cell", position.alias("bin")).agg(F.sum("size").alias("bytes"))


def _reached(histogram: DataFrame, before: Column) -> DataFrame:
    """Per cell, the bin whose middle passes the wanted bytes first, with the
    bytes before it."""
    w = Window.partitionBy("cell").orderBy("bin")
    run = histogram.withColumn("upto", before + F.sum("bytes").over(w))
    last = F.max("bin").over(Window.partitionBy("cell"))
    run = run.withColumn("last", last).where((F.col("upto") > F.col("wanted")) | (F.col("bin") == F.col("last")))
    columns = [c for c in run.columns if c not in ("cell", "bin", "upto", "last", "before")]
    return run.groupBy("cell").agg(
        F.min(F.struct("bin", (F.col("upto") - F.col("bytes")).alias("before"), *columns)).alias("m")
    ).select("cell", "m.*")


def shard_documents(docs: DataFrame, shards: int, dimensions: tuple[str, ...] = ("lang", "size")) -> DataFrame:
    """``(doc_id, size, text_crc32, law, shard, slot, grown_shard)`` of every
    row, sizes of the shards near equal.

    ``size`` is the text's UTF-8 bytes and 16 more; a NULL text has none.
    ``dimensions`` are columns of ``docs`` or ``size``; NULLs sort first.
    Equal texts stay in one shard unless they fill a notable part of it.
    ``slot`` numbers a shard's rows from 0. ``grown_shard`` is NULL, as more
    shards mean other cells.
    """
    checkpoint_dir(docs.sparkSession)
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    size = (F.length(data) + ROW_OVERHEAD).cast("long")

    def place(name: str) -> Column:
        """Where a row lies along a dimension, from 0 to BINS."""
        if name == "size":
            return F.least(F.lit(BINS), F.log2(size.cast("double")) * 128).cast("int")
        return F.coalesce(F.crc32(F.col(name).cast("string").cast("binary")) % BINS + 1, F.lit(0)).cast("int")

    names = [f"d{i}" for i in range(len(dimensions))]
    rows = docs.select(
        "doc_id", size.alias("size"), F.crc32(data).alias("text_crc32"), *[place(d).alias(n) for d, n in zip(dimensions, names)]
    ).checkpoint()
    total = rows.agg(F.sum("size")).head()[0] or 0
    # Fewer than shards / WHOLE_GROUP_SHARE groups can be this large.
    large = (
        rows.groupBy("text_crc32", F.col("size").alias("_size"))
        .agg(F.sum("size").alias("bytes"))
        .where(F.col("bytes") > total / shards * WHOLE_GROUP_SHARE)
        .select(F.col("text_crc32").alias("_crc"), "_size", F.lit(True).alias("large"))
    )
    group = F.xxhash64("text_crc32", "size")
    own = F.when(F.col("large"), F.pmod(F.xxhash64("doc_id"), F.lit(BINS))).otherwise(0)
    rows = (
        rows.join(F.broadcast(large), (F.col("text_crc32") == F.col("_crc")) & (F.col("size") == F.col("_size")), "left")
        .withColumn("tie", F.pmod(group, F.lit(BINS)) * BINS + own)
        .drop("_crc", "_size", "large")
        .withColumns({"cell": F.lit(0), "from_shard": F.lit(0), "to_shard": F.lit(shards)})
        .checkpoint()
    )
    for _ in range((shards - 1).bit_length()):
        rows = _split(rows, names).checkpoint()
    part = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(NUMBERING_PARTS * max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 64)))
    rows = rows.withColumn("part", part)
    before = Window.partitionBy("from_shard").orderBy("part")
    counts = rows.groupBy("from_shard", "part").agg(F.count(F.lit(1)).alias("n"))
    offsets = counts.select("from_shard", "part", (F.sum("n").over(before) - F.col("n")).alias("offset"))
    within = F.row_number().over(Window.partitionBy("from_shard", "part").orderBy("doc_id", "text_crc32"))
    return (
        rows.withColumn("within", within)
        .join(offsets, ["from_shard", "part"])
        .select(
            "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("from_shard").alias("shard"),
            (F.col("offset") + F.col("within") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
        )
    )
