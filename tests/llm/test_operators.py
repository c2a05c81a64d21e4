"""Operators against brute force, exact round trips and held-out accuracy."""

import hashlib
import math
import os
import random
import re
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from churnscope.llm import jobs, near_duplicates
from churnscope.llm.components import connected_components
from churnscope.llm.decontamination import decontaminate, find_passages
from churnscope.llm.exact_dedup import find_copies
from churnscope.llm.licenses import TEMPLATES, find_licenses
from churnscope.llm.mixing import plan_mix
from churnscope.llm.near_duplicates import group_near_duplicates, prefix_depth
from churnscope.llm.sharding import permute, shard_documents
from churnscope.llm.token_counts import UnigramModel, read_pieces, token_count, zipf_scores
from churnscope.llm.urls import judge_urls
from tests.llm.samples import frame, prose, words


def test_permutation_is_one_to_one(spark):
    for size in (1, 2, 3, 5, 16, 17, 1000):
        places = spark.range(size).select(permute(F.col("id"), F.lit(size).cast("long"), 3).alias("p")).collect()
        assert sorted(r["p"] for r in places) == list(range(size))


def test_shards_are_gapless_and_do_not_depend_on_partitions(spark):
    docs = frame(spark, [(i, f"text {i % 7}", "a") for i in range(500)])
    first = shard_documents(docs, 8).select("doc_id", "shard", "slot").collect()
    again = shard_documents(docs.repartition(5, "text"), 8).select("doc_id", "shard", "slot").collect()
    assert sorted(first) == sorted(again)
    slots = defaultdict(list)
    for r in first:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {62, 63}


def test_mix_reaches_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, prose(i, rng.randrange(1, 400)), rng.choice(["a", "a", "a", "b", "c", "d", None])) for i in range(900)]
    plan = plan_mix(frame(spark, rows), (3.0, 1.0, 2.0), 1.5).collect()
    size = Counter()
    for _, text, source in rows:
        size[source] += len(text.split())
    # Water filling by bisection on the common rate.
    order = sorted([s for s in size if s]) + [None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    low, high = 0.0, 1e9
    for _ in range(200):
        rate = (low + high) / 2
        low, high = (rate, high) if sum(min(rate * weight[s], 2 * size[s]) for s in order) < 1.5 * sum(size.values()) else (low, rate)
    taken = Counter()
    for r in plan:
        taken[r["source"]] += r["taken"]
        assert 0 <= r["taken"] <= 2 * r["size"]
        assert r["target"] == pytest.approx(min(rate * weight[r["source"]], 2 * size[r["source"]]), rel=1e-6)
    assert all(taken[r["source"]] == pytest.approx(r["target"], rel=0.01) for r in plan)


def test_every_stretch_of_the_mix_has_the_sources_in_proportion(spark):
    rows = [(i, prose(i, 128), "abc"[min(i % 6, 2)]) for i in range(3000)]
    plan = [r for r in plan_mix(frame(spark, rows), (3.0, 1.0, 2.0), 0.5, 1.0).collect() if r["taken"]]
    target = {r["source"]: r["target"] for r in plan}
    plan.sort(key=lambda r: r["first_slot"])
    share = {s: t / sum(target.values()) for s, t in target.items()}
    for first in range(0, len(plan) - 150, 150):
        taken = Counter()
        for row in plan[first : first + 150]:
            taken[row["source"]] += row["taken"]
        assert all(taken[s] / sum(taken.values()) == pytest.approx(share[s], abs=0.06) for s in share), (first, taken)


def test_tiny_sources_reach_their_targets_beside_large_ones(spark):
    rows = [(i, "word " * 1_000_000, f"large{i % 3}") for i in range(9)]
    rows += [(100 + i, "word " * (60, 130, 300)[i % 3], f"tiny{i}") for i in range(30)]
    docs = frame(spark, rows).repartition(8)
    sums = plan_mix(docs, (3.0, 1.0, 2.0), 1.5).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"))
    got = {r["source"]: (r["taken"], r["target"]) for r in sums.collect()}
    assert len(got) == 33
    assert all(target > 0 and abs(taken - target) <= 0.5 for taken, target in got.values()), got


def test_exact_copies_match_grouping(spark):
    rng = random.Random(6)
    texts = ["a  b", "a b", "a\tb", "a b ", "a b\n\n", "A b", "x", None, "", " ", "a\u00a0b"]
    rows = [(i, rng.choice(texts), "s") for i in range(600)]
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(i)
    want = {
        i: (min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    }
    got = {r[0]: tuple(r[1:]) for r in find_copies(frame(spark, rows)).collect()}
    assert got == want


def _similar(texts):
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for i, t in texts.items() if (w := words(t))}
    return [
        (a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) - 1e-9
    ]


@pytest.mark.parametrize("block", [512, 7])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    rng, texts = random.Random(8), {}
    for family in range(12):
        base = prose(family, 120).split()
        for _ in range(25 if family == 0 else 4):
            copy = list(base)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(len(copy))] = f"edit{rng.randrange(5)}"
            texts[len(texts)] = " ".join(copy)
    pairs = _similar(texts)
    links, root = Counter(), {i: i for i in texts}
    find = lambda i: i if root[i] == i else find(root[i])
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
        a, b = sorted((find(a), find(b)))
        root[b] = a
    got = group_near_duplicates(frame(spark, [(i, t, "s") for i, t in texts.items()])).collect()
    assert len(pairs) > 50
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in got} == {i: (find(i), links[i]) for i in texts}


def test_a_crowded_node_is_searched_beyond_its_blocks(spark, monkeypatch):
    """Copies in blocks of their own, with two families under one node, still end in their families' classes."""
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 3)
    monkeypatch.setattr(near_duplicates, "prefix_lengths", lambda threshold, recall: [0])
    texts = {10 * f + i: f"{prose(f, 60)} end{i}" for f in range(4) for i in range(9)}
    got = group_near_duplicates(frame(spark, [(i, t, "s") for i, t in texts.items()])).collect()
    assert {(r["doc_id"], r["class_id"], r["n_links"]) for r in got} == {(i, i // 10 * 10, 8) for i in texts}
    kept = near_duplicates.drop_near_duplicates(frame(spark, [(i, t, "s") for i, t in texts.items()]))
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 10, 20, 30]


def test_prefix_is_shortened_until_recall_is_met():
    depth = prefix_depth(0.8, 0.9995)
    meets = lambda d: 1 - (1 - 0.8**d) ** near_duplicates.TREES
    assert meets(depth) >= 0.9995 > meets(depth + 1)
    assert near_duplicates.prefix_lengths(0.8, 0.9995) == [6, depth]


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 60).select(F.col("id").alias("u"), (F.col("id") - 1).alias("v"))
    assert {tuple(r) for r in connected_components(edges).collect()} == {(i, 0) for i in range(1, 60)}


@pytest.mark.parametrize("block", [500_000, 40])
def test_passages_match_a_plain_search(spark, block):
    items = {1: prose(1, 30), 2: "Rare short item", 3: prose(1, 30), 4: None, 5: "..."}
    texts = {i: prose(100 + i, 40) for i in range(20)}
    texts[3] += " " + items[1][: len(items[1]) // 2] + " " + prose(7, 5)
    texts[4] = "a rare, SHORT item! and rare short things"
    texts[5] = None
    want = {}
    for i, text in texts.items():
        w, hit, found = words(text), set(), set()
        for item, t in items.items():
            n = words(t)
            size = min(10, len(n))
            grams = {tuple(n[k : k + size]) for k in range(len(n) - size + 1)} if n else set()
            for k in range(len(w)):
                if size and tuple(w[k : k + size]) in grams:
                    hit.update(range(k, k + size))
                    found.add(str(item))
        want[i] = (len(w), sorted(hit), sorted(found))
    docs = frame(spark, [(i, t, "s") for i, t in texts.items()])
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = find_passages(docs, benchmark, block_ngrams=block).collect()
    assert {r["doc_id"]: tuple(r["passages"]) for r in got} == want
    assert {r["doc_id"] for r in decontaminate(docs, benchmark).collect()} == {i for i in texts if not want[i][1]}
    cut = {r["doc_id"]: r["text"] for r in decontaminate(docs, benchmark, remove="spans").collect()}
    assert cut[4] == "a ! and rare short things"
    assert {i for i in texts if cut[i] == texts[i]} == {i for i in texts if not want[i][1]}


def test_license_notices(spark):
    mit = TEMPLATES[0][1].replace("free of charge", "at no charge whatsoever").upper()
    rows = [
        (1, prose(1, 50) + " " + mit + " " + prose(2, 50)), (2, "under CC-BY-NC 4.0, or the MIT License. The mit license!"),
        (3, "the rights to use, copy, modify"), (4, prose(3, 90)),
    ]
    got = {r["doc_id"]: r for r in find_licenses(frame(spark, [(i, t, "s") for i, t in rows])).collect()}
    assert got[1]["labels"] == ["mit"] and got[1]["n_base"] == 0 and got[1]["notices"][0]["first"] == 50
    assert (got[2]["n_base"], got[2]["first_word"], got[2]["last_word"]) == (3, 1, 11)
    assert got[2]["base_labels"] == ["cc-by", "mit"]
    assert got[3]["labels"] == [] and got[4]["labels"] == []


def test_license_notices_of_similar_wording(spark):
    long = "This work is licensed under a Creative Commons {} International License."
    texts = {
        long.format("Attribution 4.0"): ["cc-by"],
        long.format("Attribution-ShareAlike 4.0"): ["cc-by-sa"],
        long.format("Attribution-NonCommercial 4.0"): ["cc-by-nc"],
        long.format("Attribution-NonCommercial-ShareAlike 4.0"): ["cc-by-nc-sa"],
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License.": ["cc-by-nc-nd"],
        long.format("Attribution 4.0") + " Figures: " + long.format("Attribution-ShareAlike 4.0"): ["cc-by", "cc-by-sa"],
        "Photo: CC BY-NC": ["cc-by", "cc-by-nc"],
        "Licensed under CC BY-NC-SA 4.0": ["cc-by", "cc-by-nc-sa"],
        "Photo: CC BY 4.0": ["cc-by"],
        dict(TEMPLATES)["gpl"]: ["gpl"],
        dict(TEMPLATES)["gpl"].replace("GNU", "GNU Lesser"): ["lgpl"],
        "This source code is subject to the terms of the Example Public License, v. 2.0.": [],
    }
    rows = [(i, f"{prose(i, 20)} {t} {prose(i, 20)}", "s") for i, t in enumerate(texts)]
    got = {r["doc_id"]: r["labels"] for r in find_licenses(frame(spark, rows)).collect()}
    assert got == dict(enumerate(texts.values()))


def test_license_job_matches_a_plain_phrase_search(spark, tmp_path):
    rng = random.Random(9)
    parts = ["gnu", "general", "public", "license", "apache", "cc", "by", "mit", "nc", "CC-BY", "MIT license,", "é", "GNU General Public License"]
    rows = [(i, " ".join(rng.choice(parts) for _ in range(rng.randrange(40))), "s") for i in range(300)] + [(300, None, "s")]
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    got = {r["doc_id"]: r for r in jobs.license_notices(spark, str(tmp_path)).collect()}
    for i, text, _ in rows:
        w = words(text)
        places = sorted((k, label) for p, label in phrases.items() for k in range(len(w)) if w[k : k + len(p.split())] == p.split())
        base = sorted({label for _, label in places})
        edges = (places[0][0], places[-1][0]) if places else (None, None)
        assert (got[i]["n_words"], got[i]["n_base"], got[i]["first_word"], got[i]["last_word"]) == (len(w), len(places), *edges)
        assert got[i]["base_labels"] == ",".join(base) and set(base) <= set(got[i]["labels"].split(",")) | {""}
        assert got[i]["score"] == 1 if places else 0 <= got[i]["score"] <= 1


def test_license_notices_with_added_words(spark):
    mit, gpl = (dict(TEMPLATES)[label].split() for label in ("mit", "gpl"))
    half = len(mit) // 2
    numbered = lambda w, n: " ".join(f"{i // n + 1} {x}" if i % n == 0 else x for i, x in enumerate(w))
    texts = {
        " ".join([*mit[:half], "see", "file", "header", "below", *mit[half:]]): (["mit"], 1),
        numbered(mit, 8): (["mit"], 1),
        numbered(mit, 5): (["mit"], 1),
        numbered(gpl, 6).replace("1 This", "dnl This"): (["gpl"], 1),
        " ".join(mit + mit): (["mit"], 2),
        " ".join(mit[: half // 2]): ([], 0),
        # Another license that has many of the same words.
        "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software, to use, study, "
        "copy, merge, embed, modify, redistribute, and sell modified and unmodified copies of the Font Software": ([], 0),
    }
    rows = [(i, f"{prose(i, 20)} {t} {prose(i, 20)}", "s") for i, t in enumerate(texts)]
    got = find_licenses(frame(spark, rows)).collect()
    assert {r["doc_id"]: (r["labels"], len(r["notices"])) for r in got} == dict(enumerate(texts.values()))
    assert all(n["share"] == 1 for r in got for n in r["notices"])


def test_url_rules_and_templates(spark):
    urls = [
        "HTTP://News.Example.NET/en/1?x#y", "https://example.net/de", "http://a.example.com/de/x", "http://b.org/fr/1",
        "http://b.org", "http://b.org?u=http://c.net/", "no scheme", None, "http://notexample.com/de/", "x://net/a",
    ]
    pages = [(i, u) for i, u in enumerate(urls)]
    pages += [(100 + i, f"http://site.org/{'spam' if i % 2 else 'blog'}/{i}") for i in range(200)]
    good = spark.createDataFrame([(100 + i, 1 - i % 2) for i in range(150)], "page_id long, good int")
    out = judge_urls(spark.createDataFrame(pages, "page_id long, url string"), good, jobs.URL_RULES).collect()
    got = {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in out}
    assert [got[i] for i in range(len(urls))] == [
        ("news.example.net", "/en/1", "example.net/en/"), ("example.net", "/de", "net/"),
        ("a.example.com", "/de/x", "example.com/de/"), ("b.org", "/fr/1", "org/fr/"), ("b.org", "", None),
        ("b.org", "", None), ("", "", None), ("", "", None), ("notexample.com", "/de/", None), ("net", "/a", "net/"),
    ]
    verdict = {r["page_id"]: (r["template"], r["verdict"]) for r in out}
    assert all(verdict[100 + i] == (("/spam/*", "block") if i % 2 else ("/blog/*", "allow")) for i in range(200))


def test_small_and_deep_directories_are_judged_by_their_labels(spark):
    section = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    urls = [(f"http://site.org/{section(i % 100)}/{i}", i % 100 != 7) for i in range(4000)]
    urls += [(f"http://deep.org/a/b/c/d/{'bad' if i % 100 == 7 else section(i % 100)}/{i}/x", i % 100 != 7) for i in range(4000)]
    urls += [(f"http://year.org/{1900 + i % 100}/{i}", i % 100 != 7) for i in range(4000)]
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(urls)], "page_id long, url string")
    good = spark.createDataFrame([(i, int(g)) for i, (_, g) in enumerate(urls)], "page_id long, good int")
    got = {r["page_id"]: r["verdict"] for r in judge_urls(pages, good, []).collect()}
    assert got == {i: "allow" if g else "block" for i, (_, g) in enumerate(urls)}


def test_a_directory_of_poor_pages_is_blocked(spark, tmp_path):
    # Made-up documents and pages: prose is good, single words repeated with odd marks are not.
    poor = lambda i: " ".join([f"x{i}%%%", "buy###"] * 40)
    docs = [(i, prose(i, 80) if i % 2 else poor(i), "s") for i in range(200)]
    frame(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    page = "<html><head><title>x</title><style>p{{}}</style></head><body><nav><li>a</li><li>b</li></nav><p>{}</p></body></html>"
    pages = [(i, f"http://site.org/{'blog' if i % 2 else 'spam'}/{i}", page.format(prose(500 + i, 60) if i % 2 else poor(i))) for i in range(100)]
    pages += [(100, "http://site.org/blog/none", None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r["page_id"]: r["verdict"] for r in jobs.url_verdicts(spark, str(tmp_path)).collect()}
    assert all(got[i] == ("allow" if i % 2 else "block") for i in range(100)) and got[100] == "allow"


def _best_score(word, pieces, fallback):
    best, longest = [(0.0, 0)] + [(-math.inf, 0)] * len(word), 64
    for end in range(1, len(word) + 1):
        options = [(best[end - 1][0] + fallback, best[end - 1][1] + len(word[end - 1].encode()))]
        options += [(best[k][0] + pieces[word[k:end]], best[k][1] + 1) for k in range(max(0, end - longest), end) if word[k:end] in pieces]
        best[end] = max(options, key=lambda o: o[0])
    return best[-1][1]


def test_token_counts_match_plain_dynamic_programming(spark):
    names = read_pieces()
    model = UnigramModel(names)
    pieces = dict(zip(names, zipf_scores(len(names)), strict=True))
    assert max(map(len, names)) <= 64
    rows = [(1, "The quick brown fox, isn't it?\n\nÜber-naïve 中文 \U0001f600 x"), (2, "a" * 300 + " supercalifragilistic"), (3, None)]
    rows += [(10 + i, prose(i, 60)) for i in range(5)]
    # Long stretches without a space, within one block and across blocks.
    rows += [(20, "".join(prose(3, 300).split())), (21, "中文没有空格" * 12_000 + "x"), (22, "".join(prose(4, 12_000).split()))]
    got = frame(spark, [(i, t, "s") for i, t in rows]).select("doc_id", token_count("text", model).alias("c")).collect()
    want = {i: sum(_best_score("▁" + w, pieces, model.fallback) for w in (t or "").split()) for i, t in rows}
    assert {r["doc_id"]: r["c"]["n_tokens"] for r in got} == want


def test_a_megabyte_without_spaces_takes_seconds():
    model = UnigramModel(read_pieces())
    data = random.Random(1).choices(b"ABCDEFGHIJabcdefghij0123456789+/", k=1 << 20)
    start = time.perf_counter()
    tokens = model.count([bytes(data)])
    assert time.perf_counter() - start < 60 and 1 << 18 < tokens[0] < 1 << 20


def test_language_and_quality_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    language = jobs.document_languages(spark, sf001).where("held_out").join(docs, "doc_id")
    assert language.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97
    quality = jobs.document_quality(spark, sf001).where("held_out").join(labels.where("quality is not null"), "doc_id")
    assert quality.agg(F.avg((F.col("quality") == F.col("predicted")).cast("double"))).first()[0] > 0.95
