"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a target number of words from its weight.  A target of 1.4
times the source takes each document once - a complete epoch - and fills the
remaining 0.4 by the method of Efraimidis and Spirakis (2006): a document of
quality w draws the key u ** (1 / w) with u uniform in (0, 1), and documents
are taken in descending order of keys while they fit.

Taking documents in key order up to a budget means taking all keys above a
cut-off.  So no source is ever sorted: word counts per source and range of
keys find the range in which the budget runs out, and only this range is
ordered.  What the last document leaves over is filled in the same way from
the documents that still fit.  Applying the cut-offs takes no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lagscope.llm.tables import keep

#: Ranges of keys counted per source.
RANGES = 4096
#: How often the rest of a budget is offered to documents that still fit.
FILLS = 3
#: Up to so many sources, tables with one row per source are sent to the documents; beyond, both are shuffled.
SENT_SOURCES = 50_000

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``sizes`` (source, source_size) with number and target of each source.

    Sources in code point order, null last, take the weights in turn.  They
    share ``share`` times all words by weight; no target exceeds ``most``
    times its source, and what is cut off goes to the others by weight.  Then
    the capped sources are those with the smallest cap for their weight, which
    one ordered pass over the sources finds.
    """
    everything = Window.partitionBy()
    rows = sizes.withColumn("number", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    rows = rows.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights) + 1).cast("int")))
    rows = rows.withColumn("cap", most * F.col("source_size"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    capped = F.coalesce(F.sum("cap").over(order), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(order), F.lit(0.0))
    rows = rows.withColumn("level", (share * F.sum("source_size").over(everything) - capped) / open_weight)
    rows = rows.withColumn("fits", F.when(F.col("cap") >= F.col("level") * F.col("weight"), F.col("level")))
    level = F.first("fits", ignorenulls=True).over(Window.orderBy(F.col("cap") / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap")))
    return rows.select("source", "source_size", "number", target.alias("target"))


def _per_source(table: DataFrame, sources: int) -> DataFrame:
    """``table``, of one row per source, for a join with documents: a source with most of them should not meet in one task."""
    return F.broadcast(table) if sources <= SENT_SOURCES else table


def _fill(rows: DataFrame, budgets: DataFrame, sources: int) -> DataFrame:
    """Per source: ``cut``, such that the keys above it fit the budget ``left``, and the ``used`` words.

    ``rows`` (number, size, key) are the documents on offer."""
    rows = rows.withColumn("range", F.floor((1 - F.col("key")) * RANGES))
    totals = rows.groupBy("number", "range").agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("number").orderBy("range"))
    totals = totals.withColumn("upto", upto).join(budgets, "number")
    over = totals.where("upto > left").groupBy("number").agg(F.min("range").alias("range"), F.min_by(F.col("upto") - F.col("words"), "range").alias("before"))
    # Equal keys are copies of one row; the default frame takes all of them or none.
    taken = F.col("before") + F.sum("size").over(Window.partitionBy("number").orderBy(F.desc("key")))
    last = rows.join(_per_source(over, sources), ["number", "range"]).withColumn("taken", taken).join(budgets, "number").where("taken <= left")
    last = last.groupBy("number").agg(F.min("key").alias("last_key"), F.max("taken").alias("last_taken"))
    whole = totals.groupBy("number").agg(F.max("upto").alias("all"))
    return (
        whole.join(over, "number", "left")
        .join(last, "number", "left")
        .select(
            "number",
            F.coalesce("last_key", 1 - F.col("range") / RANGES, F.lit(-1.0)).alias("cut"),
            F.coalesce("last_taken", "before", "all").alias("used"),
        )
    )


def _keyed(docs: DataFrame, quality: DataFrame, seed: int, columns: Sequence[str]) -> DataFrame:
    """``columns`` of ``docs`` as a struct row, with source, size and sampling key."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / float(1 << 53)
    rows = docs.select(F.struct(*columns).alias("row"), "doc_id", "source", word_count("text").alias("size"), uniform.alias("uniform"))
    # A merge join at every size: rows are then moved once and never held in memory.
    rows = rows.join(quality.select("doc_id", "quality").hint("merge"), "doc_id", "left")
    weight = F.when(F.col("quality") > 0, F.col("quality")).otherwise(1.0)
    return rows.select("row", "source", "size", F.pow("uniform", 1 / weight).alias("key"))


def _plan(rows: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Per source its size, target, complete epochs and the rules for one more copy, from rows (source, size, key)."""
    sources = keep(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most), "sources")
    sources = sources.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1))
    count = sources.count()
    numbers = _per_source(sources.select(F.col("source").alias("named"), "number"), count)
    rows = rows.where("size > 0").join(numbers, F.col("source").eqNullSafe(F.col("named"))).select("number", "size", "key")

    # Each fill adds a rule: documents of at most ``left`` words with a key in [cut, below) are taken.
    left = sources.select("number", (F.col("target") - F.col("epochs") * F.col("source_size")).alias("left"))
    rules, below = None, sources.select("number", F.lit(2.0).alias("below"))
    for _ in range(FILLS):
        offered = rows.join(_per_source(left.join(below, "number"), count), "number").where("size <= left and key < below").select("number", "size", "key")
        found = left.join(below, "number").join(_fill(offered, left, count), "number", "left")
        found = keep(found.select("number", "left", "below", F.coalesce("cut", "below").alias("cut"), F.coalesce("used", F.lit(0)).alias("used")), "fills")
        rules = found if rules is None else rules.union(found)
        left = found.select("number", (F.col("left") - F.col("used")).alias("left"))
        below = found.select("number", F.col("cut").alias("below"))
    rules = rules.groupBy("number").agg(F.collect_list(F.struct("left", "below", "cut")).alias("rules"))
    plan = keep(sources.join(rules, "number", "left").select(F.col("source").alias("named"), "source_size", "target", "epochs", "rules"), "mix")
    return _per_source(plan, count)


def _copies(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    chosen = F.exists("rules", lambda r: (F.col("size") <= r["left"]) & (F.col("key") < r["below"]) & (F.col("key") >= r["cut"]))
    copies = (F.col("epochs") + F.when((F.col("size") > 0) & chosen, 1).otherwise(0)).cast("int")
    return keyed.join(plan, F.col("source").eqNullSafe(F.col("named")), "left").withColumn("copies", copies)


def mixed(docs: DataFrame, quality: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """The share of each document in the mix: doc_id, size, source_size, target, taken, source, copies.

    ``docs`` needs doc_id, text and source; other columns are ignored.
    ``quality`` (doc_id, quality) has at most one row per doc_id; documents
    without a positive quality count as 1.  size is the number of words,
    ``copies`` how often the mix takes the document (0 and up) and ``taken``
    the words this makes.  Documents without words are taken once per complete
    epoch.  Copies of a whole row are taken alike.  The result depends only on
    the rows and the seed.
    """
    rows = keep(_keyed(docs, quality, seed, ["doc_id"]), "document-keys")
    out = _copies(rows, _plan(rows.select("source", "size", "key"), weights, share, most))
    return out.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def take_mix(docs: DataFrame, quality: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mixed`` takes it, columns unchanged."""
    rows = keep(_keyed(docs, quality, seed, ["doc_id"]).drop("row"), "document-keys")
    out = _copies(_keyed(docs, quality, seed, docs.columns), _plan(rows, weights, share, most))
    return out.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
