"""Conversation repair against a plain search over whole edit strings."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnscope.llm import conversations
from churnscope.llm.conversations import SYMBOLS, conversation_checksums, pair_grammar, repair_conversations, run_matrices

SCHEMA = "conv_id long, turn long, role string, text string, place string, run string"


def _next(state):
    return 3 if state == 2 else 2


def _best_repair(rows):
    """Report and repaired lines of one conversation, by dynamic programming over complete letter strings."""
    seen, faults, count = set(), [], Counter()
    for _, role, text in rows:
        body = text.rstrip(" \t\n\x0b\f\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
        count[fault] += 1

    def offer(best, state, option):
        best[state] = min(best.get(state, option), option)

    def insert(best):
        for _ in range(3):
            for state, (cost, letters, lines) in list(best.items()):
                role = {2: "user", 3: "assistant"}[_next(state)]
                offer(best, _next(state), (cost + 3, letters + "I", (*lines, role + ":")))

    best = {0: (0, "", ())}
    for (_, role, text), fault in zip(rows, faults, strict=True):
        insert(best)
        after = {}
        for state, (cost, letters, lines) in best.items():
            offer(after, state, (cost + 4, letters + "D", lines))
            if fault in ("blank", "duplicate"):
                continue
            cost += 3 * (fault == "truncated")
            new = {2: "user", 3: "assistant"}[_next(state)]
            offer(after, _next(state), (cost + 3, letters + "R", (*lines, f"{new}:{text}")))
            target = {"s": 1, "u": 2, "a": 3}.get(role[:1])
            if target == 1 and state == 0 or target == _next(state):
                offer(after, target, (cost, letters + "K", (*lines, f"{role}:{text}")))
        best = after
    insert(best)
    cost, letters, lines = min(best[s] for s in (0, 3) if s in best)
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    found = (gaps, count["blank"], count["duplicate"], count["truncated"], illegal, cost, letters)
    return found, hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None


def _made_up_turns(rng, length):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    texts = ["Yes.", "No!", "Why?", "cut off", " ", "", "Same.\n"]
    rows = []
    for turn in range(length):
        if rng.random() < 0.1:
            continue
        text = rng.choice(texts) if rng.random() < 0.4 else f"Turn {turn} says {rng.randrange(99)}" + rng.choice([".", "", "! "])
        rows.append((turn, rng.choice(roles[:2] if rng.random() < 0.7 else roles), text))
        if rng.random() < 0.1:
            rows.append(rows[-1])
    return rows


@pytest.mark.parametrize("block_bits", [12, 2])
def test_repairs_match_a_plain_search(spark, monkeypatch, block_bits):
    monkeypatch.setattr(conversations, "BLOCK_BITS", block_bits)
    rng = random.Random(5)
    made_up = {i: _made_up_turns(rng, rng.choice([1, 2, 3, 5, 8, 8, 8, 40])) for i in range(150)}
    made_up[500] = _made_up_turns(rng, 700)
    made_up = {i: rows for i, rows in made_up.items() if rows}
    turns = spark.createDataFrame([(i, *r, "x", "y") for i, rows in made_up.items() for r in rows], SCHEMA)
    report, repaired = repair_conversations(turns.repartition(7))
    sums = {r["conv_id"]: r["sha256"] for r in conversation_checksums(repaired).collect()}
    got = {r["conv_id"]: (tuple(r)[1:], sums.get(r["conv_id"])) for r in report.collect()}
    assert got == {i: _best_repair(rows) for i, rows in made_up.items()}


def test_odd_turns(spark):
    rows = [
        (1, None, "user", "First."), (1, 0, "assistant", "Second."), (2, None, None, None), (2, None, None, None),
        (None, 0, "user", "No id."), (None, 1, "assistant", "Still none."), (3, 0, "user", "word " * 1_000_000 + "."),
    ]
    turns = spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA)
    report, repaired = repair_conversations(turns)
    got = {r["conv_id"]: tuple(r)[1:] for r in report.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK"), 2: (0, 2, 0, 0, 1, 8, "DD"), None: (0, 0, 0, 0, 0, 0, "KK"), 3: (0, 0, 0, 0, 0, 3, "KI"),
    }
    lines = repaired.orderBy("conv_id", "block", "place").select("conv_id", "role", F.length("text")).collect()
    assert [tuple(r) for r in lines] == [
        (None, "user", 6), (None, "assistant", 11), (1, "user", 6), (1, "assistant", 7), (3, "user", 5_000_001), (3, "assistant", 0),
    ]
    empty, none = repair_conversations(turns.limit(0))
    assert empty.count() == none.count() == conversation_checksums(none).count() == 0


def test_grammar_gives_the_same_runs_and_matrices():
    rng = random.Random(2)
    runs = sorted({"".join(rng.choice("bcbcbcabl") for _ in range(rng.randrange(1, 60))) for _ in range(200)} | {"bbbbbbb"})
    rules, written = pair_grammar(runs, 2)

    def expand(symbol):
        return SYMBOLS[symbol] if symbol < len(SYMBOLS) else "".join(map(expand, rules[symbol - len(SYMBOLS)]))

    assert len(rules) > 20 and ["".join(map(expand, w)) for w in written] == runs
    plain = lambda m: [e and (e[0], conversations._letters(e[1])) for e in m]
    alone = {run: plain(run_matrices([run])[run]) for run in runs}
    assert {run: plain(m) for run, m in run_matrices(runs).items()} == alone
