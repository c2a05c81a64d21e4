"""Mixing of sources to target weights on a low-discrepancy schedule.

The words of the mix are shared among the sources by weight. No source gives
more than ``most_passes`` times its own words; what it cannot take goes to
the others by weight.

The mix is a sequence of slots of ``BLOCK_WORDS`` words. Slot ``t`` maps the
golden-ratio point ``frac(t * phi)`` through the sources' cumulative shares,
so every stretch of the mix has the sources in their proportions. Each
source's documents are shuffled by a hash into one stream, cut into blocks of
equal words. The source's r-th slot takes its r-th block, starting over at
the end of the stream, until its target is reached. Slots that a source lacks
for its target, as small ones may, are added at the end of the mix. Reading
documents by their first slot gives a mix whose every stretch has the sources
in proportion.

Defined results: a null text has no words and takes none; a null source is
a source of its own, after all others. A source without words has target 0.
Repeated rows are separate rows. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.storage import stored

BLOCK_WORDS = 128

_POINTS = 1 << 31
_GOLDEN = 1327217885  # 2^31 over the golden ratio, rounded to an odd number
_CELLS = 1 << 12
_STRIPES = 1 << 12
_RUN = 1 << 14
_SURPLUS = 1.05


def word_count(text: str | Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    totals: DataFrame, weights: Sequence[float], total_share: float, most_passes: float
) -> DataFrame:
    """Add ``place``, ``weight`` and ``target`` to one row per source with its ``source_size``.

    Weights repeat along the sources in code-point order, null last. With the
    sources in order of how soon they fill up, the first one that the common
    rate (words per unit of weight) does not fill fixes that rate.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    placed = totals.withColumn("place", F.row_number().over(by_name) - 1)
    weight = F.array(*[F.lit(float(w)) for w in weights])[F.col("place") % len(weights)]
    most = F.col("source_size") * most_passes
    ranked = placed.withColumn("weight", weight).withColumn("_most", most).withColumn("_full", most / weight)
    earlier = Window.orderBy("_full", "place").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("_full", "place").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) * total_share - F.coalesce(F.sum("_most").over(earlier), F.lit(0.0))
    rate = left / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
    rated = ranked.withColumn("_rate", F.when(rate <= F.col("_full"), rate))
    common = F.first("_rate", ignorenulls=True).over(whole)
    target = F.least(F.coalesce(common * F.col("weight"), F.col("_most")), F.col("_most"))
    return rated.withColumn("target", target).select("source", "source_size", "place", "weight", "target")


def _slots_needed() -> Column:
    """Blocks of whole passes over a source and of the begun one that reach its ``target``."""
    words, size, block = F.round("target").cast("long"), F.col("source_size"), F.lit(BLOCK_WORDS).cast("long")
    return F.floor(words / size) * F.ceil(size / block) + F.ceil(words % size / block)


def _schedule(sources: DataFrame, slots: int) -> DataFrame:
    """One row per slot with its number, its source's place and its rank among that source's slots, enough for every target."""
    upto = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    end = F.sum("target").over(upto) / F.sum("target").over(whole)
    shares = sources.where("target > 0").withColumn("end", end)
    last = F.lead("end").over(Window.orderBy("place")).isNull()
    shares = shares.withColumn("end", F.when(last, 1.0).otherwise(F.col("end")))
    shares = shares.withColumn("begin", F.coalesce(F.lag("end").over(Window.orderBy("place")), F.lit(0.0)))
    # Points and shares meet in equal cells of the unit interval, so that no slot is compared with every source.
    cells = F.sequence(F.floor(F.col("begin") * _CELLS), F.floor(F.col("end") * _CELLS))
    shares = shares.select("place", "begin", "end", F.explode(cells).alias("_cell"))
    point = (F.col("id") % _POINTS * _GOLDEN % _POINTS) / float(_POINTS)
    slot = sources.sparkSession.range(slots).withColumn("_point", point).withColumn("_cell", F.floor(F.col("_point") * _CELLS))
    owned = slot.join(shares, "_cell").where((F.col("_point") >= F.col("begin")) & (F.col("_point") < F.col("end")))
    owned = owned.select("place", F.col("id").alias("slot"), F.floor(F.col("id") / _RUN).alias("_run"))
    # Ranks are counted within runs of slots and shifted by the runs before.
    runs = owned.groupBy("place", "_run").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("place").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("place", "_run", "_n", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("place", "_run").orderBy("slot")) - 1
    ranked = owned.withColumn("_inside", inside).join(runs, ["place", "_run"])
    ranked = ranked.select("place", (F.col("_before") + F.col("_inside")).alias("rank"), "slot")
    # The last block of each pass is short, and a small source's share of the points is a matter of luck.
    dealt = runs.groupBy("place").agg(F.max(F.col("_before") + F.col("_n")).alias("_dealt"))
    short = sources.where("target > 0").select("place", _slots_needed().alias("_needed")).join(dealt, "place", "left")
    short = short.withColumn("_dealt", F.coalesce("_dealt", F.lit(0).cast("long"))).where("_dealt < _needed")
    added = short.select("place", "_dealt", F.explode(F.sequence("_dealt", F.col("_needed") - 1)).alias("rank"))
    return ranked.unionByName(added.select("place", "rank", (F.col("rank") - F.col("_dealt") + slots).alias("slot")))


def _streams(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Each document's first word in its source's shuffled stream (``begin``)."""
    order = F.xxhash64("doc_id", "key")
    rows = sized.where("size > 0").join(sources.select("source", "place"), F.col("source").eqNullSafe(F.col("_source")))
    rows = rows.drop("source").withColumn("_order", order).withColumn("_stripe", F.pmod("_order", F.lit(_STRIPES)))
    stripes = rows.groupBy("place", "_stripe").agg(F.sum("size").alias("_words"))
    before = Window.partitionBy("place").orderBy("_stripe").rowsBetween(Window.unboundedPreceding, -1)
    stripes = stripes.select("place", "_stripe", F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("place", "_stripe").orderBy("_order", "doc_id", "key").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    return rows.join(stripes, ["place", "_stripe"]).withColumn("begin", F.col("_before") + F.col("_inside"))


def plan_mix(
    docs: DataFrame, weights: Sequence[float] = (1.0,), total_share: float = 1.0, most_passes: float = 2.0
) -> DataFrame:
    """How many words the mix takes of each document.

    One row per row of ``docs`` (``doc_id``, ``source``, ``text``): doc_id,
    source, key (a hash of the text), size, source_size, target (words that
    the source is to give), taken (words taken, repeats counted) and first_slot
    (the first slot of the mix with words of the document; null if none).
    ``total_share`` is the length of the mix over that of all documents.
    """
    if total_share > most_passes:
        raise ValueError("total_share cannot exceed most_passes")
    sized = docs.select("doc_id", "source", F.xxhash64("text").alias("key"), word_count("text").alias("size"))
    sized = stored(sized, "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(source_targets(totals, weights, total_share, most_passes), "mix-sources")
    wanted, n_sources = sources.agg(F.coalesce(F.sum("target"), F.lit(0.0)), F.count(F.lit(1))).first()
    slots = int(wanted / BLOCK_WORDS * _SURPLUS) + 4 * n_sources

    block, size = F.lit(BLOCK_WORDS).cast("long"), F.col("source_size")
    per_pass = F.ceil(size / block)
    taken = _schedule(sources, slots).join(sources, "place").select(
        "place",
        (F.col("rank") % per_pass).alias("_block"),
        (F.floor(F.col("rank") / per_pass) * size).alias("_pass"),
        size,
        "target",
        "slot",
    )
    left = F.round("target").cast("long") - F.col("_pass") - F.col("_block") * block
    words = F.least(block, size - F.col("_block") * block, left)
    taken = taken.withColumn("_words", words).where("_words > 0").select("place", "_block", "_words", "slot")

    streams = _streams(sized.withColumnRenamed("source", "_source"), sources)
    end = F.col("begin") + F.col("size")
    blocks = F.sequence(F.floor(F.col("begin") / block), F.floor((end - 1) / block))
    pieces = streams.withColumn("_block", F.explode(blocks)).join(taken, ["place", "_block"], "left")
    first = F.col("_block") * block
    last = first + F.coalesce("_words", F.lit(0))
    overlap = F.greatest(F.least(end, last) - F.greatest(F.col("begin"), first), F.lit(0))
    # A document with words is the only one of its source to begin where it does.
    used = pieces.groupBy("place", "begin", "doc_id", "key", "size").agg(
        F.sum(overlap).cast("long").alias("taken"), F.min(F.when(overlap > 0, F.col("slot"))).alias("first_slot")
    )
    used = used.join(sources, "place").select("doc_id", "source", "key", "size", "source_size", "target", "taken", "first_slot")
    empty = sized.where("size = 0").withColumnRenamed("source", "_source")
    empty = empty.join(sources, F.col("source").eqNullSafe(F.col("_source")))
    nothing = {"taken": F.lit(0).cast("long"), "first_slot": F.lit(None).cast("long")}
    return used.unionByName(empty.withColumns(nothing).select(*used.columns))


def mix_documents(
    docs: DataFrame, weights: Sequence[float] = (1.0,), total_share: float = 1.0, most_passes: float = 2.0
) -> DataFrame:
    """The mix itself: each document as often as its words are taken, rounded to whole texts.

    The columns are those of ``docs``. Rows with equal id, source and text
    share what is taken of them equally. Documents without words are left out.
    """
    plan = plan_mix(docs, weights, total_share, most_passes)
    row = F.xxhash64("doc_id", "source", "key")
    passes = F.round(F.sum("taken") / F.sum("size")).cast("int")
    plan = plan.where("taken > 0").groupBy(row.alias("key"), "size").agg(passes.alias("passes")).where("passes > 0")
    keyed = docs.select(F.xxhash64("doc_id", "source", F.xxhash64("text")).alias("key"), F.struct(*docs.columns).alias("row"))
    repeated = keyed.join(plan.drop("size"), "key").select("row", F.explode(F.sequence(F.lit(1), F.col("passes"))))
    return repeated.select("row.*")
