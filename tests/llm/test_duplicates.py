"""Near-duplicates, line removal, fingerprints and vector search against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lapframe.llm import neighbours
from lapframe.llm.components import connected_components
from lapframe.llm.line_dedup import delete_shared_lines, patience_matches
from lapframe.llm.neighbours import BinaryCodes, CodeIndex, nearest_neighbours
from lapframe.llm.ordering import in_descending_ranges
from lapframe.llm.phrase_fingerprint import _toss, fingerprint_all, likeness
from lapframe.llm.simhash import fingerprint, keep_one_of_each, near_duplicates, near_fingerprints
from llm.helpers import documents

WORDS = [f"w{i}" for i in range(500)]


def sentence(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The  quick\tBrown fox é jumps\nover the the the the dog"
    words = text.lower().split()
    hashes = [xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text) == expected
    assert fingerprint(" \n") == 0
    assert fingerprint("A b") == xxh64_intdigest(b"a b", 42)


def test_tiles_find_every_component(spark):
    draw = np.random.default_rng(3)
    base = draw.integers(0, 2**63, 60, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in draw.choice(64, draw.integers(0, 4), replace=False)) for _ in range(600)], dtype=np.uint64)
    prints = np.unique(np.concatenate([base, np.repeat(base, 10) ^ flips]))
    rows = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "fingerprint long")
    found = {r["node"]: r["root"] for r in connected_components(near_fingerprints(rows, 4, tile=16)).collect()}
    label = np.arange(len(prints))
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    for _ in prints:
        label = np.array([label[row].min() for row in near])
    got = [found.get(int(x), int(x)) for x in prints.view(np.int64)]
    assert len(set(zip(got, label.tolist()))) == len(set(got)) == len(set(label.tolist()))


def test_near_duplicates_with_odd_rows(spark):
    texts = [sentence(1, 400), sentence(2), sentence(1, 400) + " end", None, "", sentence(2)]
    rows = {r["doc_id"]: r["component_id"] for r in near_duplicates(documents(spark, texts)).collect()}
    assert rows == {0: 0, 1: 1, 2: 0, 3: 3, 4: 3, 5: 1}
    unknown = documents(spark, ["x", "x", texts[1], "y"]).withColumn("doc_id", F.lit(None).cast("long"))
    table = documents(spark, texts).unionByName(unknown)
    repeated = table.unionByName(table.limit(2)).unionByName(documents(spark, ["z", "z"]).withColumn("doc_id", F.lit(9).cast("long")))
    kept = [tuple(r) for r in keep_one_of_each(repeated).select("doc_id", "text").collect()]
    assert sorted(kept, key=str) == sorted([(0, texts[0]), (1, texts[1]), (3, None), (9, "z"), (None, "x"), (None, "y")], key=str)
    assert near_duplicates(documents(spark, ["a"]).limit(0)).count() == 0


def test_patience_keeps_order_and_equality():
    for seed in range(200):
        pick = random.Random(seed)
        a, b = ([pick.randrange(12) for _ in range(pick.randrange(15))] for _ in range(2))
        found = patience_matches(a, b)
        assert all(a[i] == b[j] for i, j in found)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(found, found[1:]))
        assert len(patience_matches(a, a)) == len(a)


def test_shared_passages_go_from_the_later_document(spark):
    passage = [sentence(10, 30), "short line", sentence(11, 30)]
    texts = [
        "\n".join(["first", *passage, "own"]),
        "\n".join(["second", *passage, "mine", "short line"]),
        None,
        "",
        "short line\nother",
        "\n".join(passage),
    ]
    rows = documents(spark, texts).withColumn("deleted_lines", F.lit("clash"))
    found = {r["doc_id"]: (r["text"], r["deleted_lines"]) for r in delete_shared_lines(rows).collect()}
    assert found[0] == (texts[0], 0) and found[4] == (texts[4], 0) and found[2] == (None, 0) and found[3] == ("", 0)
    assert found[1] == ("second\nmine\nshort line", 3)
    assert found[5] == ("", 3)
    assert delete_shared_lines(rows.limit(0)).count() == 0


def test_passages_of_short_lines_go_however_common(spark):
    passage = [sentence(20 + i, 12) for i in range(4)]
    texts = ["\n".join([f"own {i}", *passage]) for i in range(120)]
    found = {r["doc_id"]: r["text"] for r in delete_shared_lines(documents(spark, texts)).collect()}
    assert found == {0: texts[0]} | {i: f"own {i}" for i in range(1, 120)}


def test_passages_go_whose_lines_stand_apart_in_earlier_documents(spark):
    passage = [sentence(30, 19), *(sentence(31 + i, n) for i, n in enumerate((12, 12, 12, 3, 2)))]
    # Documents 0 to 5 have one line each, and document 6 all but the last.
    texts = [*passage, "\n".join(passage[:-1]), "\n".join(["a", *passage, "b"]), "\n".join(["c", *passage, "d"])]
    found = {r["doc_id"]: r["text"] for r in delete_shared_lines(documents(spark, texts)).collect()}
    assert [found[i] for i in range(7)] == texts[:7]
    assert found[7] == "\n".join(["a", passage[-1], "b"]) and found[8] == "c\nd"


def expected_texts(texts, least):
    """Each text without the lines that lie in a block with enough words of an earlier text."""
    split = [t.split("\n") for t in texts]
    for i, later in enumerate(split):
        gone = set()
        for earlier in split[:i]:
            for a in range(len(later)):
                for b in range(len(earlier)):
                    n = 0
                    while a + n < len(later) and b + n < len(earlier) and later[a + n] == earlier[b + n]:
                        n += 1
                    if sum(len(x.split()) for x in later[a : a + n]) >= least:
                        gone.update(range(a, a + n))
        yield "\n".join(line for j, line in enumerate(later) if j not in gone)


def test_deleted_lines_equal_brute_force(spark):
    menu = "\n\n".join(f"item{i}" for i in range(11))
    one, other = ("\n".join(sentence(seed + i, 9) for i in range(4)) for seed in (40, 50))
    texts = [
        f"a\n{one}\nb\n{other}\nc\n{menu}",
        f"own\n{menu}\nend",  # few words between many blank lines
        f"d\n{one}\ne\n{one}\nf",  # repeated in the later document
        f"{other}\ng\n{one}",  # in another order
        f"\t{one}\nh\n\n\t\n{other}\n",
    ]
    pick = random.Random(9)
    lines = ["", "\t", "one", "two words", *(sentence(60 + i, 6) for i in range(5))]
    texts += ["\n".join(pick.choices(lines, k=pick.randrange(1, 14))) for _ in range(60)]
    found = {r["doc_id"]: r["text"] for r in delete_shared_lines(documents(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == list(expected_texts(texts, 20))
    assert found[1] == texts[1] and found[2] == "d\ne\nf" and found[3] == "g"


def test_neighbours_that_differ_get_labels_that_differ():
    draw = np.random.default_rng(10)
    for kind in (np.uint8, np.uint64):
        symbols = draw.integers(0, np.iinfo(kind).max, 2000, dtype=kind)
        labels = _toss(symbols, np.array([0, 700]))
        for i in range(1, len(symbols)):
            if i != 700 and symbols[i] != symbols[i - 1]:
                differ = int(symbols[i]) ^ int(symbols[i - 1])
                bit = (differ & -differ).bit_length() - 1
                assert labels[i] == 2 * bit + (int(symbols[i]) >> bit & 1)
                assert i == 1 or i == 701 or symbols[i - 1] == symbols[i - 2] or labels[i] != labels[i - 1]


def test_phrase_fingerprints_ignore_offsets():
    text = sentence(5, 400)
    same, shifted, other, empty = fingerprint_all([text, "zz " + text, sentence(6, 400), ""])
    assert fingerprint_all(["", "aaaa" * 5000, text])[2] == same
    like = lambda a, b: likeness.func(*(__import__("pandas").Series([x]) for x in (a, b)))[0]
    assert like(same, same) == 1 and like(empty, empty) == 1 and like(empty, same) == 0
    assert like(same, shifted) > 0.9 > 0.2 > like(same, other)


def test_next_row_in_descending_order(spark):
    ids = [*range(0, 3000, 7), 10**9, -5]
    rows, order = in_descending_ranges(spark.createDataFrame([(i,) for i in ids], "id long"), "id")
    found = rows.withColumn("next", F.lead("id").over(order)).filter("not guest").collect()
    ids.sort(reverse=True)
    assert {r["id"]: r["next"] for r in found} == dict(zip(ids, ids[1:] + ids[:1])) and len(found) == len(ids)


def test_index_finds_all_codes_within_the_radius():
    codes = np.random.default_rng(1).integers(0, 256, (3000, 4), dtype=np.uint8)
    index = CodeIndex(codes)
    for radius in (0, 3, 7, 10, 32):
        expected = np.flatnonzero(np.bitwise_count(codes ^ codes[5]).sum(axis=1) <= radius)
        assert index.within_radius(codes[5], radius).tolist() == expected.tolist()


def test_neighbours_with_ties_and_unusable_vectors(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(600, 16))
    vectors[100] = vectors[7] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1050, [0.0] * 16), (1100, [float("nan")] * 16), (1150, [None] * 16), (1200, [1.0, 2.0])]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).toPandas()
    assert found.groupby("query_id").size().to_dict() == dict.fromkeys(range(0, 600, 50), 5)
    assert found[found.query_id == 0].sort_values("rank").vec_id.tolist()[:2] == [7, 100]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query, group in found.groupby("query_id"):
        score = unit @ unit[query]
        assert score[group.vec_id] == pytest.approx(group.score.to_numpy())
        score[query] = -2
        hits += len(set(np.argsort(-score)[:5]) & set(group.vec_id))
    assert hits >= 0.9 * len(found)
    assert BinaryCodes(vectors, 5).encode(unit).shape == (600, 2)


def test_neighbours_over_many_tiles_and_odd_tables(spark, monkeypatch):
    vectors = np.random.default_rng(15).normal(size=(300, 8))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    asks = F.col("vec_id") % 10 == 0
    whole = {tuple(r)[:3] for r in nearest_neighbours(rows, asks).collect()}
    monkeypatch.setattr(neighbours, "TILE", 4)  # by chance, some tiles are empty
    monkeypatch.setattr(neighbours, "QUERY_TILE", 7)
    cut = {tuple(r)[:3] for r in nearest_neighbours(rows.unionByName(rows.limit(50)), asks).collect()}
    assert len(cut) == 150 and len(cut & whole) > 130
    assert nearest_neighbours(rows.limit(0), asks).count() == 0
    assert [tuple(r) for r in nearest_neighbours(rows.filter("vec_id = 0"), asks).collect()] == []
