"""Exact deduplication by a tree merge of sorted digest runs.

Texts are compared after each run of ASCII white space is replaced by one
space. Rows are dealt over ``NODES`` nodes. A node's run holds one entry per
digest, in order: the smallest id and the number of rows. In each round,
nodes whose numbers differ in one digit exchange their runs, so that a digest
gathers at the node its own bits name, and merge the sorted runs of their
``FAN_IN`` partners. After the last round every digest is whole. The result
then goes back down the same tree, so no task ever joins more than
``FAN_IN`` entries of one digest, however many copies a text has.

An entry stands for equal texts only if SHA-256, length and a second,
independent hash all agree.

Defined results: a null text equals an empty one. Of equal texts the row
with the smallest id stays; rows with a null id come last. Exactly one row
of each group stays, also among rows that repeat an id. An empty table gives
an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.storage import stored

DIGIT_BITS = 6
FAN_IN = 1 << DIGIT_BITS
ROUNDS = 2
NODES = FAN_IN**ROUNDS

_DIGEST = ("digest", "check")


def normalised(text: str | Column) -> Column:
    """Text with each run of ASCII white space as one space; null is empty."""
    return F.coalesce(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "), F.lit(""))


def _merge(runs: DataFrame) -> DataFrame:
    """Merge the runs that have met at each node into one sorted run."""
    met = runs.repartition("node").sortWithinPartitions("node", *_DIGEST)
    return met.groupBy("node", *_DIGEST).agg(F.min("least_id").alias("least_id"), F.sum("rows").alias("rows"))


def _after_round(turn: int) -> Column:
    """Node where an entry stands after a round: one more digit comes from its digest."""
    digit = F.lit(FAN_IN - 1).cast("long")
    place = DIGIT_BITS * turn
    own = F.col("node").bitwiseAND(F.lit(NODES - 1 - ((FAN_IN - 1) << place)).cast("long"))
    return own + F.shiftleft(F.shiftright("check", place).bitwiseAND(digit), place)


def find_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``).

    Columns: doc_id, keep_id (id of the row that stays), group_size, kept and
    text_sha256 of the normalised text.
    """
    text = normalised("text")
    check = F.xxhash64(text, F.octet_length(text))
    rows = docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"), check.alias("check"))
    rows = stored(rows.withColumn("node", F.pmod(F.xxhash64("doc_id", "digest"), F.lit(NODES))), "digests")

    first = rows.groupBy("node", *_DIGEST).agg(F.min("doc_id").alias("least_id"), F.count(F.lit(1)).alias("rows"))
    runs = [stored(first, "digest-runs")]
    for turn in range(ROUNDS):
        runs.append(stored(_merge(runs[-1].withColumn("node", _after_round(turn))), "digest-runs"))

    whole = runs[-1]
    for turn in reversed(range(ROUNDS)):
        below = runs[turn].select("node", *_DIGEST).withColumn("_above", _after_round(turn))
        above = whole.withColumnRenamed("node", "_above")
        whole = below.join(above, ["_above", *_DIGEST]).drop("_above")

    same = Window.partitionBy("node", *_DIGEST, "doc_id").orderBy("doc_id")
    marked = rows.withColumn("_copy", F.row_number().over(same)).join(whole, ["node", *_DIGEST])
    return marked.select(
        "doc_id",
        F.col("least_id").alias("keep_id"),
        F.col("rows").cast("long").alias("group_size"),
        (F.col("doc_id").eqNullSafe(F.col("least_id")) & (F.col("_copy") == 1)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
