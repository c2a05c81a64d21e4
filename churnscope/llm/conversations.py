"""Repair of conversations whose turns are missing, repeated, blank, cut off or given to the wrong role.

A repaired conversation may begin with a system turn and then alternates
between user and assistant, ending with the assistant. Each row is kept,
given another role (R, cost 3) or deleted (D, cost 4); an empty turn may be
inserted anywhere (I, cost 3). Blank and repeated turns must be deleted; a
turn that is cut off costs 3 more unless it is deleted. Of all repairs with
the least cost the one whose letters come first in ASCII order is taken.

Every row becomes one symbol for its role and fault. What a run of symbols
does to a conversation is a small min-plus matrix: the least cost, and the
letters as a rope, from each state (nothing yet, after a system, user or
assistant turn) to each other one. Re-Pair replaces frequent neighbouring
symbols by rules, so the matrix of a common run is worked out once for all
conversations that contain it. Conversations are cut into blocks of
``BLOCK_TURNS``; only block matrices meet in one place, so a conversation may
be of any length.

Defined results: a null role or text counts as an empty one; an empty or
unknown role can only be changed or deleted. Turns are ordered by number,
those without one first; equal numbers by role, then by a hash of the text.
Rows without a conversation id form one conversation. An empty table gives
empty results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.storage import stored

BLOCK_BITS = 12
BLOCK_TURNS = 1 << BLOCK_BITS

WHITE = " \t\n\x0b\f\r"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

# A symbol is a letter from "a": its role's place in ROLES, plus 4 if the turn is cut off, 8 if it must be deleted.
ROLES = "sua?"
SYMBOLS = [chr(97 + i) for i in range(12)]
STATES = 4
_START, _SYSTEM, _USER, _ASSISTANT = range(STATES)
# Empty turns that complete a conversation which stops in each state.
_TAIL = (0, 2, 1, 0)

# Rules are made for pairs of symbols that occur at least so often among the distinct runs of a slice.
_PAIR_COUNT = 16
_SLICE_SYMBOLS = 1 << 16

_MODULUS, _RADIX = (1 << 61) - 1, 0x9E3779B97F4A7C1

# A rope is (length, hash, radix power, left, right); a leaf has a letter in place of ``left``.
_LETTERS = {c: (1, ord(c), _RADIX, c, None) for c in "DIKR"}


def _join(a: tuple, b: tuple) -> tuple:
    return a[0] + b[0], (a[1] * b[2] + b[1]) % _MODULUS, a[2] * b[2] % _MODULUS, a, b


def _precedes(a: tuple, b: tuple) -> bool:
    """Whether rope ``a`` comes before ``b``; neither begins with the other unless they are equal."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x[:2] == y[:2]:
            continue
        if x[0] == y[0] == 1:
            return x[3] < y[3]
        if x[0] >= y[0]:
            left += (x[4], x[3])
            right.append(y)
        else:
            right += (y[4], y[3])
            left.append(x)
    return False


def _letters(rope: tuple) -> str:
    out, stack = [], [rope]
    while stack:
        node = stack.pop()
        if node[0] == 1:
            out.append(node[3])
        else:
            stack += (node[4], node[3])
    return "".join(out)


def _next_state(state: int) -> int:
    """State after an inserted turn or one with a new role."""
    return _ASSISTANT if state == _USER else _USER


def _turn_matrix(symbol: int) -> list:
    """Cheapest edits of one row, with turns inserted before it, from each state to each other one."""
    role, fault = symbol % 4, symbol // 4
    found: dict[int, tuple[int, str]] = {}
    for start in range(STATES):
        state, inserted = start, 0
        while inserted < 3:
            cost, extra = inserted * INSERT_COST, TRUNCATED_COST * (fault == 1)
            options = [(state, cost + DELETE_COST, "D")]
            if fault < 2:
                options.append((_next_state(state), cost + REROLE_COST + extra, "R"))
                if (role == 0 and state == _START) or (role in (1, 2) and role + 1 == _next_state(state)):
                    options.append((role + 1, cost + extra, "K"))
            for end, cost, letter in options:
                option = (cost, "I" * inserted + letter)
                found[start * STATES + end] = min(found.get(start * STATES + end, option), option)
            state, inserted = _next_state(state), inserted + 1
    matrix: list = [None] * STATES**2
    for place, (cost, text) in found.items():
        rope = _LETTERS[text[0]]
        for letter in text[1:]:
            rope = _join(rope, _LETTERS[letter])
        matrix[place] = (cost, rope)
    return matrix


_TURNS = [_turn_matrix(s) for s in range(len(SYMBOLS))]


def _then(a: list, b: list) -> list:
    """Matrix of the run of ``a`` followed by that of ``b``."""
    out: list = [None] * STATES**2
    for start in range(STATES):
        row = [(m, e) for m, e in enumerate(a[start * STATES : start * STATES + STATES]) if e]
        for end in range(STATES):
            costs = [(e[0] + b[m * STATES + end][0], e[1], b[m * STATES + end][1]) for m, e in row if b[m * STATES + end]]
            if not costs:
                continue
            least = min(c[0] for c in costs)
            best = None
            for cost, left, right in costs:
                if cost == least:
                    rope = _join(left, right)
                    if best is None or _precedes(rope, best):
                        best = rope
            out[start * STATES + end] = (least, best)
    return out


def pair_grammar(runs: Sequence[str], pair_count: int = _PAIR_COUNT) -> tuple[list[tuple[int, int]], list[np.ndarray]]:
    """Re-Pair: rules for the most frequent neighbours, most frequent first, and the runs written with them.

    Rule ``i`` stands for symbol ``len(SYMBOLS) + i``.
    """
    flat = np.frombuffer("`".join([*runs, ""]).encode(), np.uint8).astype(np.int64) - 97
    rules: list[tuple[int, int]] = []
    while len(flat) > 1:
        both = (flat[:-1] >= 0) & (flat[1:] >= 0)
        pairs, counts = np.unique((flat[:-1] << 32 | flat[1:])[both], return_counts=True)
        if not len(pairs) or counts.max() < pair_count:
            break
        pair = int(pairs[counts.argmax()])
        x, y = pair >> 32, pair & 0xFFFFFFFF
        at = np.flatnonzero((flat[:-1] == x) & (flat[1:] == y))
        if x == y:
            # In a stretch of one symbol every second place begins a pair.
            new = np.ones(len(at), bool)
            new[1:] = np.diff(at) > 1
            first = np.maximum.accumulate(np.where(new, at, 0))
            at = at[(at - first) % 2 == 0]
        flat[at] = len(SYMBOLS) + len(rules)
        rules.append((x, y))
        flat = np.delete(flat, at + 1)
    ends = np.flatnonzero(flat < 0)
    return rules, [part[part >= 0] for part in np.split(flat, ends[:-1])] if len(ends) else []


def run_matrices(runs: Sequence[str]) -> dict[str, list]:
    """Matrix of every distinct non-empty run of symbols."""
    out: dict[str, list] = {}
    distinct = sorted(set(runs))
    first = 0
    while first < len(distinct):
        last, size = first, 0
        while last < len(distinct) and (last == first or size + len(distinct[last]) <= _SLICE_SYMBOLS):
            size += len(distinct[last])
            last += 1
        rules, written = pair_grammar(distinct[first:last])
        known = list(_TURNS)
        for x, y in rules:
            known.append(_then(known[x], known[y]))
        for run, symbols in zip(distinct[first:last], written, strict=True):
            matrix = known[symbols[0]]
            for symbol in symbols[1:]:
                matrix = _then(matrix, known[symbol])
            out[run] = matrix
        first = last
    return out


_OPTIONS_TYPE = "struct<costs:array<long>,ranks:array<int>>"


def _options(runs: pa.Array) -> pa.Array:
    """Least cost from state to state (-1: impossible), and the order of a start state's letters."""
    texts = runs.to_pylist()
    summary = {}
    for run, matrix in run_matrices(texts).items():
        ranks = [0] * STATES**2
        for start in range(STATES):
            row = [p for p in range(start * STATES, start * STATES + STATES) if matrix[p]]
            for p in row:
                ranks[p] = sum(_precedes(matrix[o][1], matrix[p][1]) for o in row if o != p)
        summary[run] = {"costs": [e[0] if e else -1 for e in matrix], "ranks": ranks}
    kind = pa.struct([("costs", pa.list_(pa.int64())), ("ranks", pa.list_(pa.int32()))])
    return pa.array([summary[t] for t in texts], kind)


_ROUTE_TYPE = "struct<cost:long,path:array<struct<block:long,start:int,end:int,last:boolean>>>"


def _cheapest_path(blocks: list[dict]) -> dict:
    """Cheapest states at the block borders, ties by the letters in between."""
    left = [t * INSERT_COST for t in _TAIL]
    to_go = [left]
    for block in reversed(blocks):
        costs = block["costs"]
        left = [
            min((costs[s * STATES + e] + left[e] for e in range(STATES) if costs[s * STATES + e] >= 0 and left[e] is not None), default=None)
            for s in range(STATES)
        ]
        to_go.append(left)
    to_go.reverse()
    state, path = _START, []
    for i, block in enumerate(blocks):
        costs, ranks = block["costs"], block["ranks"]
        after = to_go[i + 1]
        ends = [
            (ranks[state * STATES + e], e) for e in range(STATES)
            if costs[state * STATES + e] >= 0 and after[e] is not None
            and costs[state * STATES + e] + after[e] == to_go[i][state]
        ]
        end = min(ends)[1]
        path.append({"block": block["block"], "start": state, "end": end, "last": i == len(blocks) - 1})
        state = end
    return {"cost": to_go[0][_START], "path": path}


def _routes(blocks: pa.Array) -> pa.Array:
    step = pa.struct([("block", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("last", pa.bool_())])
    kind = pa.struct([("cost", pa.int64()), ("path", pa.list_(step))])
    return pa.array([_cheapest_path(b) for b in blocks.to_pylist()], kind)


_EDITS_TYPE = "struct<audit:string,turns:array<struct<row:int,role:string>>>"


def _edits_of(run: str, letters: str, state: int) -> dict:
    """The letters of a block and its turns: the row each comes from (-1: inserted) and its new role, if any."""
    turns, row = [], 0
    for letter in letters:
        kept = letter == "K"
        if letter != "D":
            state = ROLES.index(ROLES[(ord(run[row]) - 97) % 4]) + 1 if kept else _next_state(state)
            role = None if kept else ("user" if state == _USER else "assistant")
            turns.append({"row": -1 if letter == "I" else row, "role": role})
        row += letter != "I"
    return {"audit": letters, "turns": turns}


def _edits(runs: pa.Array, starts: pa.Array, ends: pa.Array, last: pa.Array) -> pa.Array:
    rows = list(zip(runs.to_pylist(), starts.to_pylist(), ends.to_pylist(), last.to_pylist(), strict=True))
    matrices = run_matrices([r[0] for r in rows])
    turn = pa.struct([("row", pa.int32()), ("role", pa.string())])
    out = []
    for run, start, end, closes in rows:
        letters = _letters(matrices[run][start * STATES + end][1]) + "I" * (_TAIL[end] if closes else 0)
        out.append(_edits_of(run, letters, start))
    return pa.array(out, pa.struct([("audit", pa.string()), ("turns", pa.list_(turn))]))


def _hash_of(*parts: Column) -> Column:
    """One hash of several short values; a null differs from every text."""
    return F.md5(F.concat_ws("|", *[F.coalesce(F.md5(p.cast("string")), F.lit("-")) for p in parts]))


def _keyed(turns: DataFrame) -> DataFrame:
    """Turns with a hash ``said`` of conversation, role and text, and ``row_key`` of these and the turn's number."""
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    rows = rows.withColumn("said", _hash_of(F.col("conv_id"), F.col("role"), F.col("text")))
    return rows.withColumn("row_key", _hash_of(F.col("said"), F.col("turn")))


def _marked(rows: DataFrame) -> DataFrame:
    """One row per distinct turn: its symbol, number of copies and faults."""
    body = F.rtrim("text", F.lit(WHITE))
    rows = rows.select(
        "conv_id", "turn", "role", "said", "row_key", (body == "").alias("blank"),
        (~F.right(body, F.lit(1)).isin(".", "!", "?")).alias("open"),
    )
    distinct = rows.groupBy("conv_id", "turn", "role", "said", "row_key", "blank", "open").agg(F.count(F.lit(1)).alias("copies"))
    order = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    earliest = distinct.groupBy("said").agg(F.min(order).alias("earliest"))
    marked = distinct.join(earliest, "said").withColumn("repeat", ~F.col("earliest").eqNullSafe(order))
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    lost = F.col("blank") | F.col("repeat")
    letter = lambda fault: F.char(F.lit(97) + role + 4 * fault)
    symbol = F.when(lost, letter(2)).when(F.col("open"), letter(1)).otherwise(letter(0))
    return marked.select(
        "conv_id", "turn", "role", "row_key", "copies",
        F.concat(symbol, F.repeat(letter(2), (F.col("copies") - 1).cast("int"))).alias("run"),
        F.when(F.col("blank"), F.col("copies")).otherwise(0).alias("blank"),
        F.when(F.col("blank"), 0).otherwise(F.col("copies") - (~F.col("repeat")).cast("int")).alias("duplicate"),
        (~lost & F.col("open")).cast("int").alias("truncated"),
    )


def _illegal(run: str) -> Column:
    """Neighbours in a run whose roles do not follow each other."""
    roles = F.translate(run, "".join(SYMBOLS), ROLES * 3)
    pairs = F.length(roles) - 1
    legal = F.regexp_count(roles, F.lit("(?=su|ua|au)"))
    return F.greatest(pairs - legal, F.lit(0)).cast("long")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Report per conversation, and the repaired turns, of rows ``conv_id, turn, role, text``.

    The report has conv_id, gaps (missing turn numbers), blank, duplicate and
    truncated turns (a row counts once, in this order), illegal (neighbouring
    turns whose roles do not follow each other), cost and audit (the letters
    of all edits). Repaired turns have conv_id, block and place, which order
    them, role and text.
    """
    marked = _marked(_keyed(turns))
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "row_key")]
    placed = marked.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(placed.withColumn("place", F.monotonically_increasing_id()), "conversation-turns")

    # Rows of a conversation stand together, so each block holds a stretch of one conversation.
    row = F.struct("place", "run", "row_key", "copies")
    blocks = placed.groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("part")).agg(
        F.array_sort(F.collect_list(row)).alias("rows")
    )
    blocks = blocks.select(
        "conv_id", F.col("rows")[0]["place"].alias("block"), F.array_join("rows.run", "").alias("run"),
        # A key for the first of equal rows; the others are deleted.
        F.flatten(F.transform("rows", lambda r: F.concat(F.array(r.row_key), F.array_repeat(F.lit(None).cast("string"), (r.copies - 1).cast("int"))))).alias("keys"),
    )
    blocks = stored(blocks.withColumn("options", F.arrow_udf(_options, _OPTIONS_TYPE)("run")), "conversation-blocks")

    ends = F.struct(
        "block", "options.costs", "options.ranks", _illegal("run").alias("illegal"),
        F.concat(F.left("run", F.lit(1)), F.right("run", F.lit(1))).alias("ends"),
    )
    routes = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(ends)).alias("parts"))
    # The last role of each block and the first of the next one are neighbours too.
    borders = F.transform(
        F.expr("slice(parts, 2, size(parts))"),
        lambda part, i: _illegal(F.concat(F.right(F.col("parts")[i]["ends"], F.lit(1)), F.left(part.ends, F.lit(1)))),
    )
    add = lambda a, b: a + b
    routes = routes.select(
        "conv_id", F.aggregate(F.concat("parts.illegal", borders), F.lit(0).cast("long"), add).alias("illegal"),
        F.arrow_udf(_routes, _ROUTE_TYPE)("parts").alias("route"),
    )
    routes = stored(routes, "conversation-routes")

    steps = routes.select(F.explode("route.path").alias("s")).select("s.*")
    edited = blocks.drop("options").join(steps, "block")
    edited = edited.withColumn("edits", F.arrow_udf(_edits, _EDITS_TYPE)("run", "start", "end", "last"))
    edited = stored(edited.select("conv_id", "block", "keys", "edits"), "conversation-edits")

    piece = F.struct("block", "edits.audit")
    audits = edited.groupBy(F.struct("conv_id").alias("c")).agg(F.array_join(F.array_sort(F.collect_list(piece))["audit"], "").alias("audit"))
    faults = placed.groupBy(F.struct("conv_id").alias("c")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.sum(f).cast("long").alias(f) for f in ("blank", "duplicate", "truncated")],
    )
    costs = routes.select(F.struct("conv_id").alias("c"), "illegal", F.col("route.cost").alias("cost"))
    report = faults.join(costs, "c").join(audits, "c")
    report = report.select("c.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    return report, _repaired_turns(turns, edited)


def _repaired_turns(turns: DataFrame, edited: DataFrame) -> DataFrame:
    made = edited.select("conv_id", "block", "keys", F.posexplode("edits.turns").alias("place", "t"))
    made = made.select(
        "conv_id", "block", "place", F.col("t.role").alias("new_role"),
        F.when(F.col("t.row") >= 0, F.get("keys", F.col("t.row"))).alias("row_key"),
    )
    texts = _keyed(turns).select("row_key", "role", "text").dropDuplicates(["row_key"])
    kept = made.join(texts, "row_key").select("conv_id", "block", "place", F.coalesce("new_role", "role").alias("role"), "text")
    inserted = made.where("row_key is null").select("conv_id", "block", "place", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return kept.unionByName(inserted)


def conversation_checksums(turns: DataFrame, order: Sequence[str] = ("block", "place")) -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text``, joined by line feeds, in the given order.

    A checksum needs its text in order, so one task reads a conversation from
    begin to end; it holds one batch of rows at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, current = None, None
        done: list[tuple] = []

        def flush() -> pa.RecordBatch:
            ids, sums = zip(*done) if done else ((), ())
            return pa.record_batch([pa.array(ids, kind), pa.array(sums, pa.string())], ["conv_id", "sha256"])

        kind = pa.int64()
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                line = f"{role}:{text}".encode()
                if state is not None and conv == current:
                    state.update(b"\n" + line)
                    continue
                if state is not None:
                    done.append((current, state.hexdigest()))
                state, current = hashlib.sha256(line), conv
            yield flush()
            done = []
        if state is not None:
            done.append((current, state.hexdigest()))
            yield flush()

    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string"
    dealt = turns.repartition("conv_id").sortWithinPartitions("conv_id", *order)
    return dealt.select("conv_id", "role", "text").mapInArrow(run, schema)
