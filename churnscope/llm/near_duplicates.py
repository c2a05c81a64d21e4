"""Near-duplicate join: Jaccard similarity of word 5-grams over a MinHash LSH forest.

Each text gets one label of MinHash values per tree. Labels in order form a
prefix trie; texts whose labels begin alike stand under one of its nodes. The
search starts at long prefixes, where nearly every two texts are alike, and
shortens them step by step until a pair at the threshold meets in some tree
with probability ``recall`` or more. After each step the texts found alike
form classes, and only nodes with texts of several classes are searched again.

Texts are compared exactly on their word 5-grams. Those with the same words
are collapsed first and one of them stands for all. A crowded node is cut into
blocks, each compared within itself. Where that leaves several classes, at the
shortest prefix, all texts outside the node's largest class are compared with
the whole node. So work grows with a group of copies, not with its square.

Counting links takes every pair of a class, which grows with its square: two
blocks meet in one task at a time, and no pair is written out.

Defined results: a text of one to four words has all its words as its only
5-gram. A null text or one without words resembles nothing and is a class of
its own. Rows with a null id take part; a class without any id has a null
``class_id``. Repeated rows are copies of each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.components import connected_components
from churnscope.llm.storage import stored
from churnscope.llm.words import WordSlice, mix, windows, word_slices

SHINGLE = 5
THRESHOLD = 0.8
RECALL = 0.9995
TREES = 16
DEPTH = 6
STEP = 2

BLOCK_TEXTS = 512
BLOCK_BYTES = 8 << 20

_RNG = np.random.default_rng(5)
_FLIP = _RNG.integers(0, 1 << 63, (TREES, DEPTH)).astype(np.uint64)
_FACTOR = _RNG.integers(0, 1 << 63, (TREES, DEPTH)).astype(np.uint64) | np.uint64(1)
_PLACE = np.array([0x9FB21C651E98DF25, 0xC2B2AE3D27D4EB4F], np.uint64)


def prefix_depth(threshold: float, recall: float) -> int:
    """Longest prefix at which a pair of similarity ``threshold`` still meets with probability ``recall``."""
    depth = DEPTH
    while depth > 1 and 1 - (1 - threshold**depth) ** TREES < recall:
        depth -= 1
    return depth


def shingles(piece: WordSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word 5-grams of a slice in text order, and the place of each text's first."""
    first, value = windows(piece, SHINGLE)
    text = np.searchsorted(piece.text_first, first, side="right") - 1
    counts = piece.counts()
    for length in range(1, SHINGLE):
        short = np.flatnonzero(counts == length)
        if len(short):
            at, whole = windows(piece, length)
            text = np.concatenate([text, short])
            value = np.concatenate([value, whole[np.searchsorted(at, piece.text_first[short])]])
    order = np.argsort(text, kind="stable")
    return value[order], np.searchsorted(text[order], np.arange(piece.rows + 1))


def prefix_lengths(threshold: float, recall: float) -> list[int]:
    """Lengths at which the forest is searched, from whole labels to the prefix that reaches ``recall``."""
    last = prefix_depth(threshold, recall)
    return [*range(DEPTH, last, -STEP), last]


def _signatures(texts: pa.Array) -> pa.Array:
    """A hash of each text's words, null without any, and its labels.

    A level takes 16 bits; the first four stand in one number, the others in a second.
    """
    labels, prints = [np.zeros((0, TREES, 2), np.uint64)], [np.zeros((0, 2), np.uint64)]
    for piece in word_slices(texts):
        value, first = shingles(piece)
        some = np.flatnonzero(np.diff(first))
        label = np.zeros((piece.rows, TREES, 2), np.uint64)
        for tree in range(TREES if len(some) else 0):
            for level in range(DEPTH):
                least = np.minimum.reduceat((value ^ _FLIP[tree, level]) * _FACTOR[tree, level], first[some])
                half = level // 4
                label[some, tree, half] = (label[some, tree, half] << np.uint64(16)) | (mix(least) >> np.uint64(48))
        place = np.arange(len(piece.hashes)) - np.repeat(piece.text_first[:-1], piece.counts())
        total = np.zeros((len(place) + 1, 2), np.uint64)
        for k in (0, 1):
            np.cumsum(mix(piece.hashes ^ ((place + 1).astype(np.uint64) * _PLACE[k])), out=total[1:, k])
        labels.append(label)
        prints.append(total[piece.text_first[1:]] - total[piece.text_first[:-1]])
    label, both = np.concatenate(labels), np.concatenate(prints)
    rows = len(label)
    words = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), rows, [None, pa.py_buffer(both.tobytes())])
    words = pc.if_else(pa.array(~both.any(axis=1)), None, words.cast(pa.binary()))
    at = np.arange(0, rows * TREES + 1, TREES, dtype=np.int32)
    upper, lower = (pa.ListArray.from_arrays(at, pa.array(label[:, :, k].ravel().view(np.int64))) for k in (0, 1))
    return pa.StructArray.from_arrays([words, upper, lower], ["words", "upper", "lower"])


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, as a product of the incidence matrix with itself."""
    if len(sets) == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), common], [common, len(sets[1])]], float)
    value = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(value, kind="stable")
    value, owner = value[order], owner[order]
    number = np.cumsum(np.concatenate([[0], value[1:] != value[:-1]]))
    shared = np.bincount(number)[number] > 1
    number, owner = np.unique(number[shared], return_inverse=True)[1], owner[shared]
    out, step = np.zeros((len(sets), len(sets))), 4096
    for begin in range(0, number[-1] + 1 if len(number) else 0, step):
        a, b = np.searchsorted(number, [begin, begin + step])
        part = np.zeros((len(sets), min(step, number[-1] + 1 - begin)), np.float32)
        part[owner[a:b], number[a:b] - begin] = 1
        out += part @ part.T
    np.fill_diagonal(out, [len(s) for s in sets])
    return out


def _linked(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which texts of a group are similar to which others."""
    size = np.array([len(s) for s in sets], float)
    common = _overlaps(sets)
    linked = common >= threshold * (size[:, None] + size[None, :] - common) - 1e-9
    np.fill_diagonal(linked, False)
    return linked


def _join_classes(group: dict[str, np.ndarray], linked: np.ndarray) -> tuple[np.ndarray, ...]:
    """Edges between the classes that the links of a group join."""
    a, b = np.nonzero(linked)
    root = np.arange(len(linked))
    while True:
        lower = root.copy()
        np.minimum.at(lower, a, root[b])
        lower = np.minimum(lower, lower[lower])
        if (lower == root).all():
            break
        root = lower
    edges = np.stack([group["class"], group["class"][root]], axis=1)
    edges = np.unique(edges[edges[:, 0] != edges[:, 1]], axis=0)
    return edges[:, 0], edges[:, 1]


def _count_links(group: dict[str, np.ndarray], linked: np.ndarray) -> tuple[np.ndarray, ...]:
    """Number of rows to which each text is linked; of two blocks, only links between them count."""
    if group["left"][0] != group["right"][0]:
        linked = linked & (group["side"][:, None] != group["side"][None, :])
    links = linked @ group["copies"]
    return group["row_key"][links > 0], links[links > 0]


def _compare(
    threshold: float, outcome: Callable[..., tuple[np.ndarray, ...]], names: list[str]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare the texts of each (node, left, right) group; groups arrive one after the other."""

    def groups(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        sets = []
        for piece in word_slices(rows["text"]):
            value, first = shingles(piece)
            sets += [np.unique(value[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
        data = {c: rows[c].to_numpy() for c in rows.column_names if c != "text"}
        cuts = _edges(data)
        found = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            # A text may stand on both sides of a group.
            once = a + np.unique(data["row_key"][a:b], return_index=True)[1]
            if len(once) > 1:
                found.append(outcome({c: v[once] for c, v in data.items()}, _linked([sets[i] for i in once], threshold)))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            # The last group may go on in the next batch.
            last = _edges({c: rows[c].to_numpy() for c in ("node", "left", "right")})[-2] if len(rows) else 0
            held = rows.slice(last)
            if last:
                yield from groups(rows.slice(0, last))
        if held is not None and len(held):
            yield from groups(held)

    return run


def _edges(data: dict[str, np.ndarray]) -> np.ndarray:
    new = np.zeros(len(data["node"]), bool)
    new[:1] = True
    for c in ("node", "left", "right"):
        new[1:] |= data[c][1:] != data[c][:-1]
    return np.append(np.flatnonzero(new), len(new))


def _blocks(rows: str, size: str) -> Column:
    return F.greatest(F.ceil(F.col(rows) / BLOCK_TEXTS), F.ceil(F.col(size) / BLOCK_BYTES)).cast("int")


def _deal(blocks: str) -> Column:
    """Block of a text among ``blocks``."""
    return F.pmod(F.xxhash64("row_key"), F.col(blocks)).cast("int")


def _every(blocks: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))


def _under_nodes(texts: DataFrame, length: int) -> DataFrame:
    """One row per text and tree, with the ``node`` of the label's first ``length`` levels."""
    mask, rest = ((1 << 16 * length) - 1) << 16 * (DEPTH - length), 16 * (DEPTH - 4)
    upper, lower = (int(np.uint64(m).view(np.int64)) for m in (mask >> rest, mask & (1 << rest) - 1))
    columns = [c for c in texts.columns if c not in ("upper", "lower", "text")]
    trees = texts.select(*columns, F.posexplode(F.arrays_zip("upper", "lower")).alias("tree", "label"))
    path = F.col("label.upper").bitwiseAND(F.lit(upper)), F.col("label.lower").bitwiseAND(F.lit(lower))
    return trees.select(*columns, F.xxhash64("tree", *path).alias("node"))


def _open_nodes(under: DataFrame) -> DataFrame:
    """Nodes with texts of several classes, those with the same texts once."""
    nodes = under.groupBy("node").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("bytes").alias("bytes"),
        F.bit_xor(F.xxhash64("row_key")).alias("who"),
        F.min("class").alias("least"),
        F.max("class").alias("most"),
    )
    nodes = nodes.where("least < most").groupBy("members", "bytes", "who").agg(F.min("node").alias("node"))
    return nodes.select("node", _blocks("members", "bytes").alias("blocks"))


def _within_blocks(under: DataFrame) -> DataFrame:
    """Rows (node, left, right, row_key, class) that compare the texts of each block of each open node."""
    met = under.join(_open_nodes(under), "node").withColumn("left", _deal("blocks"))
    return met.select("node", "left", F.col("left").alias("right"), "row_key", "class")


def _across_blocks(under: DataFrame) -> DataFrame:
    """Rows like those of ``_within_blocks`` that compare texts outside a crowded node's largest class with the whole node."""
    met = under.join(_open_nodes(under).where("blocks > 1"), "node")
    classes = met.groupBy("node", "class").agg(F.count(F.lit(1)).alias("members"), F.sum("bytes").alias("bytes"))
    largest = classes.groupBy("node").agg(
        F.max(F.struct("members", "bytes", "class")).alias("largest"),
        F.sum("members").alias("members"),
        F.sum("bytes").alias("bytes"),
    )
    largest = largest.select(
        "node",
        F.col("largest.class").alias("main"),
        (F.col("members") - F.col("largest.members")).alias("members"),
        (F.col("bytes") - F.col("largest.bytes")).alias("bytes"),
    )
    met = met.join(largest.select("node", "main", _blocks("members", "bytes").alias("others")), "node")
    others = met.where("class != main").withColumn("left", _deal("others")).withColumn("right", _every("blocks"))
    whole = met.withColumn("right", _deal("blocks")).withColumn("left", _every("others"))
    columns = ["node", "left", "right", "row_key", "class"]
    return others.select(*columns).unionByName(whole.select(*columns))


def _grouped(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    rows = candidates.join(texts.select("row_key", "text"), "row_key")
    return rows.repartition("node", "left", "right").sortWithinPartitions("node", "left", "right")


def _with_class(texts: DataFrame, hung: DataFrame) -> DataFrame:
    placed = texts.join(hung.select(F.col("u").alias("row_key"), "v"), "row_key", "left")
    return placed.withColumn("class", F.coalesce("v", "row_key")).drop("v")


def _search_forest(texts: DataFrame, threshold: float, lengths: list[int]) -> DataFrame:
    """Classes of similar texts: ``u`` and its class ``v`` for every text that does not name its class itself."""
    hung = texts.select(F.col("row_key").alias("u"), F.col("row_key").alias("v")).limit(0)
    join = _compare(threshold, _join_classes, ["u", "v"])
    for length, candidates in [*((n, _within_blocks) for n in lengths), (lengths[-1], _across_blocks)]:
        met = candidates(_under_nodes(_with_class(texts, hung), length))
        edges = stored(_grouped(met, texts).mapInArrow(join, "u long, v long"), "links")
        if not edges.isEmpty():
            hung = connected_components(hung.unionByName(edges))
    return hung


def _links(texts: DataFrame, hung: DataFrame, threshold: float) -> DataFrame:
    """Number of similar rows (``links``) of every text of a class with others."""
    placed = _with_class(texts.select("row_key", "bytes", "copies"), hung).withColumnRenamed("class", "node")
    classes = placed.groupBy("node").agg(F.count(F.lit(1)).alias("members"), F.sum("bytes").alias("bytes"))
    classes = classes.where("members > 1").select("node", _blocks("members", "bytes").alias("blocks"))
    met = placed.join(classes, "node").withColumn("side", _deal("blocks")).withColumn("other", _every("blocks"))
    pairs = F.least("side", "other").alias("left"), F.greatest("side", "other").alias("right")
    met = _grouped(met.select("node", *pairs, "side", "row_key", "copies"), texts)
    count = _compare(threshold, _count_links, ["row_key", "links"])
    return met.mapInArrow(count, "row_key long, links long").groupBy("row_key").agg(F.sum("links").alias("links"))


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("row_key")


def _classes(docs: DataFrame, threshold: float, recall: float) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """All rows, their distinct texts, those texts that share a node with others, and the classes of these."""
    lengths = prefix_lengths(threshold, recall)
    signature = F.arrow_udf(_signatures, "struct<words: binary, upper: array<long>, lower: array<long>>")
    rows = docs.select("doc_id", _row_key(), F.octet_length("text").alias("bytes"), signature("text").alias("s"))
    rows = stored(rows.select("doc_id", "row_key", "bytes", "s.*"), "signatures")

    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key", "bytes")).alias("r")
    labels = F.first(F.struct("upper", "lower")).alias("l")
    texts = rows.where("words is not null").groupBy("words").agg(first, F.count(F.lit(1)).alias("copies"), labels)
    texts = stored(texts.select("words", "r.doc_id", "r.row_key", "r.bytes", "copies", "l.*"), "texts")

    # Whoever shares a longer prefix shares the shortest one too, so later steps need no other texts.
    under = _under_nodes(texts.select("row_key", "upper", "lower"), lengths[-1])
    shared = under.groupBy("node").agg(F.count(F.lit(1)).alias("members")).where("members > 1").select("node")
    keys = under.join(shared, "node").select("row_key").distinct()
    bodies = docs.select(_row_key(), "text").groupBy("row_key").agg(F.first("text").alias("text"))
    met = texts.select("row_key", "bytes", "copies", "upper", "lower").join(keys, "row_key").join(bodies, "row_key")
    met = stored(met, "candidates")
    return rows, texts, met, _search_forest(met, threshold, lengths)


def _by_row(rows: DataFrame, texts: DataFrame, hung: DataFrame) -> DataFrame:
    """One row per row of ``rows`` with its class (``head``: its first row) and the columns of its text."""
    texts = _with_class(texts.drop("upper", "lower", "bytes"), hung)
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    heads = texts.groupBy("class").agg(F.min(row).alias("head"))
    texts = texts.join(heads, "class").drop("class", "doc_id", "row_key")
    return rows.select("doc_id", "row_key", "words").join(texts, "words", "left")


def _is_kept() -> Column:
    return F.col("head").isNull() | (F.col("row_key") == F.col("head.row_key"))


def group_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``).

    Columns: doc_id, row_key (a hash of id and text), class_id (smallest id
    of the texts that are linked directly or through others), n_links (other
    rows with a similarity of ``threshold`` or more) and kept (the first row
    of its class).
    """
    rows, texts, met, hung = _classes(docs, threshold, recall)
    texts = texts.join(_links(met, hung, threshold), "row_key", "left")
    return _by_row(rows, texts, hung).select(
        "doc_id",
        "row_key",
        F.when(F.col("head").isNull(), F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("class_id"),
        F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
        _is_kept().alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """The first document of each class, with the columns of ``docs``.

    Rows that repeat both id and text count as one document.
    """
    rows, texts, _, hung = _classes(docs, threshold, recall)
    kept = _by_row(rows, texts, hung).where(_is_kept()).select("row_key").distinct()
    whole = docs.select(_row_key(), F.struct(*docs.columns).alias("row")).groupBy("row_key").agg(F.first("row").alias("row"))
    return whole.join(kept, "row_key").select("row.*")
