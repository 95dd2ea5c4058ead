"""Lexical search, vector groups and conversation tries against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapframe.llm.lexical_search import search
from lapframe.llm.prefix_trie import conversation_trie
from lapframe.llm.vector_groups import _nodes, close_groups, link_vectors, neighbour_lists
from llm.helpers import documents

VECTOR = "vec_id long, label string, embedding array<double>"


def expected_links(rows, least=0.93):
    """Numbers of links and smallest reachable ids of usable rows (id, label, vector)."""
    links = defaultdict(set)
    for i, a, x in rows:
        for j, b, y in rows:
            if i != j and a == b and np.dot(x, y) / (np.linalg.norm(x) * np.linalg.norm(y)) >= least:
                links[i].add(j)
    root = {i: i for i, *_ in rows}
    for _ in rows:
        root = {i: min([root[i], *(root[j] for j in links[i])]) for i in root}
    return {i: (len(links[i]), root[i], root[i] == i) for i in root}


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(12, 24))
    near = [b + draw.normal(size=24) * spread for b in base for spread in (0, 0, 0.05, 0.1, 0.2, 0.25, 0.3, 0.3, 0.35)]
    # Vectors on an arc, each linked with some of the others.
    arc = [np.cos(t) * base[0] + np.sin(t) * base[1] * 3 for t in np.linspace(0, 2, 60)]
    rows = [(i, "ab"[i % 5 == 0], v) for i, v in enumerate([*near, *arc, *draw.normal(size=(150, 24))])]
    odd = [(1000, None, base[0].tolist()), (1001, "a", None), (1002, "a", [0.0] * 24), (1003, "a", [float("nan")] * 24), (1004, "a", [1.0])]
    table = spark.createDataFrame([(i, k, v.tolist()) for i, k, v in rows] + odd, VECTOR).withColumn("kept", F.lit("clash"))
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in link_vectors(table.union(table.limit(3))).collect()}
    assert found == expected_links(rows) | {i: (0, i, True) for i, *_ in odd}
    assert link_vectors(table.limit(0)).count() == 0


def test_descent_goes_on_until_lists_have_the_links(spark):
    draw = np.random.default_rng(5)
    base = draw.normal(size=(700, 24))
    vectors = np.concatenate([base, base + draw.normal(size=base.shape) * 0.27])
    table = spark.createDataFrame([(i, "a", v.tolist()) for i, v in enumerate(vectors)], "id long, kind string, vector array<double>")
    angle = math.acos(0.93)
    nodes = _nodes(table, angle).cache()
    pairs = {tuple(r) for r in neighbour_lists(nodes, angle).collect()}
    unit = {r["node"]: np.array(r["centre"]) for r in nodes.collect() if r["reach"] == 0}
    wanted = {(i, i + 700) for i in range(700) if i in unit and i + 700 in unit and unit[i] @ unit[i + 700] >= 0.93}
    assert len(wanted) > 50 and len(wanted & pairs) >= 0.98 * len(wanted)


def test_members_of_close_groups_are_all_linked():
    draw = np.random.default_rng(6)
    unit = draw.normal(size=8) + draw.normal(size=(300, 8)) * 0.15
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    groups = list(close_groups(unit, math.acos(0.93) / 2))
    assert sorted(np.concatenate([g for g, *_ in groups])) == list(range(300)) and len(groups) < 100
    for places, centre, reach in groups:
        assert (unit[places] @ unit[places].T >= 0.93 - 1e-12).all()
        assert (unit[places] @ centre >= math.cos(reach) - 1e-12).all()


def expected_ranking(texts, queries, k):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = {c: c + 32 for c in range(65, 91)}
    found = {i: Counter(term.findall((t or "").translate(lower))) for i, t in enumerate(texts)}
    found = {i: c for i, c in found.items() if c}
    n, length = len(found), sum(c.total() for c in found.values())
    having = Counter(t for c in found.values() for t in c)
    rows = []
    for q, text in enumerate(queries):
        scores = []
        for i, c in found.items():
            m = 25 + 75 * c.total() * n // length
            weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * having[t] + 1))) for t in c}
            score = sum(weights[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in term.findall((text or "").translate(lower)) if t in c)
            scores += [(-score, i)] if score else []
        rows += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return rows


def test_search_equals_brute_force(spark):
    pick = random.Random(7)
    words = [f"w{i}" for i in range(300)] + ["Été", "naïve", "X"]
    texts = [" ".join(pick.choices(words, [1 / (i + 1) for i in range(len(words))], k=pick.choice((3, 40, 400)))) for _ in range(700)]
    texts += [texts[0], texts[0], None, "", "--- !", "É x_X", "rare " * 3000, "rare"]
    queries = [*texts[:40], "rare rare w1", "absent", None, "", "É X x"]
    rows = spark.createDataFrame([(i, q) for i, q in enumerate(queries)], "item_id long, text string")
    table = documents(spark, texts).withColumn("score", F.lit("clash"))
    found = sorted((r["item_id"], r["rank"], r["doc_id"], r["score"]) for r in search(table, rows).collect())
    assert found == expected_ranking(texts, queries, 10)
    assert search(table.limit(0), rows).count() == 0 and search(table, rows.limit(0)).count() == 0


def expected_trie(rows):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(v)] for c, v in turns.items()}
    members = defaultdict(list)
    for conv, path in turns.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, held in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(held) - 1) * len(node[-1][1]) if node else 0
    for node, held in members.items():
        ends = ",".join(str(c) for c in sorted(held) if len(turns[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        yield min(held), len(node), parent, len(held), children[node], leaves[node], saved[node], sha256(ends.encode()).hexdigest()


@pytest.mark.parametrize("stretch", [1, 3, 64])
def test_trie_equals_brute_force(spark, stretch):
    pick = random.Random(8)
    # Made-up turns: few different ones, so that conversations share openings.
    rows = [(c, t, pick.choice(("user", None)), pick.choice(("hi", "hello", "", None))) for c in range(80) for t in range(pick.randrange(1, 9))]
    rows += [(c, t, "user", f"turn {t}") for c in (90, 91, 5000) for t in range(40)] + [(91, 40, "user", "more")]
    rows += [(c, t, "user", "same") for c in range(100, 160) for t in (None, 0, 0, 1)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("depth", F.lit("clash"))
    # Turns of one number are told apart by content alone, so here only equal ones have the same number.
    found = [tuple(r) for r in conversation_trie(table.repartition(5), stretch).collect()]
    key = lambda row: tuple(-1 if x is None else x for x in row)
    assert sorted(found, key=key) == sorted(expected_trie(rows), key=key)


def test_trie_of_nothing(spark):
    rows = spark.createDataFrame([(None, 1, "user", "hi")], "conv_id long, turn long, role string, text string")
    assert conversation_trie(rows).count() == 0
