"""Benchmark contamination found through word windows.

Documents and benchmark items are cut into the windows of five words that start
at every word, and joined by the windows' hash. An item counts as repeated when
enough of its windows lie near each other in a document, so words may be put in,
left out or exchanged here and there. The same is done with templates, in
which numbers, units and names are typed slots: that finds questions whose names
or numbers were changed, provided the slots agree, one value of the item always
standing for one value of the document.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.session import checkpoint_dir

WINDOW = 5
SIMILARITY = 0.8
# The benchmark's windows are sent to every task up to this size, and joined by shuffle beyond.
BROADCAST_BYTES = 64 << 20
ITEM_ROW_BYTES = 200
UNITS = "kg km cm mm mph kmh ml miles meters metres hours minutes seconds dollars euros percent grams liters litres".split()
# Words that open sentences and questions are no names when capitalised.
OPENERS = (
    "a an the this that these those what which who whose whom where when why how if in on at as is are was were do does did can could "
    "and but or so he she it they we you i for to of from by with there then after before "
    "der die das ein eine wer wie wo wann warum welche welcher welches im es er sie wir ist sind und "
    "le la les un une des que qui quel quelle où quand comment pourquoi il elle ils nous vous et "
    "el los las una qué quién cuál dónde cuándo cómo por se de en"
).split()


def marked_words(text: Column) -> Column:
    """A text's words in lower case, names, units and numbers after the mark of
    their kind. The kind follows from the word alone, so a passage reads the
    same wherever it stands."""

    def marked(word: Column) -> Column:
        low, first = F.lower(word), word.substr(1, 1)
        name = (first != F.lower(first)) & ~low.isin(OPENERS)
        kind = F.when(first.between("0", "9"), "#n").when(name, "#p").when(low.isin(UNITS), "#u").otherwise("")
        return F.concat(kind, low)

    words = F.split(F.coalesce(text, F.lit("")), r"(?:[^\p{L}\p{N}.,]|[.,](?!\d))+")
    return F.transform(F.filter(words, lambda w: w != ""), marked)


def _windows(texts: DataFrame, key: str) -> DataFrame:
    """``(key, length, template, at, hash, marked)``: two rows for the window at
    every word, one of its plain words and one of its template. Texts without
    slots have no template. ``marked`` holds the window's marked words."""
    split = texts.select(key, marked_words(F.col("text")).alias("marked")).where(F.size("marked") >= WINDOW)
    plain = F.transform("marked", lambda w: F.when(w.startswith("#"), w.substr(F.lit(3), F.length(w))).otherwise(w))
    slotted = F.transform("marked", lambda w: F.when(w.startswith("#"), w.substr(1, 2)).otherwise(w))
    forms = F.array(F.struct(F.lit(False).alias("template"), plain.alias("words")), F.struct(F.lit(True).alias("template"), slotted.alias("words")))
    used = F.filter(forms, lambda f: ~f["template"] | F.exists(f["words"], lambda w: w.startswith("#")))
    texts = split.select(key, "marked", F.explode(used).alias("f")).select(key, "marked", F.size("marked").alias("length"), "f.template", "f.words")
    rows = texts.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - WINDOW + 1)).alias("at"))
    name = F.xxhash64("template", *[F.get("words", F.col("at") + i - 1) for i in range(WINDOW)])
    return rows.select(key, "length", "template", "at", name.alias("hash"), F.slice("marked", F.col("at"), WINDOW).alias("marked"))


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _consistent(matches: Column) -> Column:
    """How many windows agree with one mapping of the item's slot values to the
    document's. Each value is mapped once, the pairs met most often first."""

    def ranked(pairs: Column) -> Column:
        def rank(p: Column) -> Column:
            return F.struct((-F.size(F.filter(pairs, lambda q: q == p))).alias("n"), (p["ours"] != p["theirs"]).alias("changed"), p.alias("pair"))

        return F.array_sort(F.transform(F.array_distinct(pairs), rank))

    def taken(kept: Column, r: Column) -> Column:
        clash = F.exists(kept, lambda k: (k["ours"] == r["pair"]["ours"]) | (k["theirs"] == r["pair"]["theirs"]))
        return F.when(clash, kept).otherwise(F.concat(kept, F.array(r["pair"])))

    def agreeing(mapping: Column) -> Column:
        fits = lambda m: F.exists(m["slots"], lambda pairs: F.forall(pairs, lambda p: F.array_contains(mapping, p)))
        return F.aggregate(matches, F.lit(0).cast("long"), lambda n, m: n + F.when((F.size(m["slots"]) == 0) | fits(m), m["found"]).otherwise(0))

    none = F.from_json(F.lit("[]"), "array<struct<ours string, theirs string>>")
    mapping = _bound(F.flatten(F.flatten(F.transform(matches, lambda m: m["slots"]))), lambda pairs: F.aggregate(ranked(pairs), none, taken))
    return _bound(mapping, agreeing)


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, similarity)`` for every benchmark item that a
    document repeats, similarity being the share of the item's windows found
    near each other.

    Items under five words can't be told from chance and match nothing; NULL
    and empty texts match nothing. Repeated rows give one result.
    """
    checkpoint_dir(docs.sparkSession)
    items = (
        _windows(benchmark.select("item_id", "text").distinct(), "item_id")
        .groupBy("item_id", "length", "template", "hash")
        .agg(F.count(F.lit(1)).alias("times"), F.first("marked").alias("item_marked"))
        .checkpoint()
    )
    if items.count() * ITEM_ROW_BYTES <= BROADCAST_BYTES:
        items = F.broadcast(items)
    hits = _windows(docs.select("doc_id", "text"), "doc_id").select("doc_id", "at", "hash", "marked").join(items, "hash")
    # Stretches of four item lengths start at every second one, so a copy of up to twice the item's length lies within one.
    stretch = F.floor(F.col("at") / (2 * F.col("length")))
    pairs = F.filter(
        F.zip_with("item_marked", "marked", lambda a, b: F.struct(a.alias("ours"), b.alias("theirs"))), lambda p: p["ours"].startswith("#")
    )
    # A window that the item's template repeats can't be placed, so its slots tell nothing.
    slots = F.when(F.col("template") & (F.col("times") == 1) & (F.size(pairs) > 0), pairs)
    windows = F.col("length") - WINDOW + 1
    place = ["doc_id", "item_id", "length", "template", "stretch"]
    near = (
        hits.select("doc_id", "item_id", "length", "template", "hash", "times", slots.alias("slots"), F.explode(F.array(stretch, stretch - 1)).alias("stretch"))
        .groupBy(*place, "hash", "times")
        .agg(F.count(F.lit(1)).alias("n"), F.collect_set("slots").alias("slots"))
        .groupBy(*place)
        .agg(
            F.sum(F.least("n", "times")).alias("found"),
            F.collect_list(F.when(F.col("template"), F.struct(F.least("n", "times").alias("found"), "slots"))).alias("matches"),
        )
        .where(F.col("found") / windows >= SIMILARITY)
    )
    # Equal words are proof enough; where names or numbers were changed, the slots have to agree.
    return (
        near.select("doc_id", "item_id", (F.when(F.col("template"), _consistent(F.col("matches"))).otherwise(F.col("found")) / windows).alias("similarity"))
        .where(F.col("similarity") >= SIMILARITY)
        .groupBy("doc_id", "item_id")
        .agg(F.max("similarity").alias("similarity"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that repeat a benchmark item."""
    found = find_contamination(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
