"""Role repair, source mixing, packing and the whole pipeline."""

from __future__ import annotations

import os
import random
import subprocess
import sys
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

import corpus_pipeline
from lapframe.llm import chat_repair as C
from lapframe.llm.mixing import keyed_sizes, mix_sources, mixing_plan
from lapframe.llm.packing import PackingPlan, pack_pieces, tokenize_pieces
from llm.helpers import documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def cost_of(roles, chosen):
    """Least cost of giving the turns the chosen roles, or infinity."""
    costs = [C._options(r)[0] for r in roles]
    return sum(c[a, b] for c, a, b in zip(costs, (C.START, *chosen), chosen))


def test_repair_is_cheapest_and_independent_of_stretches(spark):
    # Made-up chat turns with roles out of order.
    draw = random.Random(4)
    chats = {c: [draw.randrange(3) for _ in range(draw.randrange(1, 7))] for c in range(25)}
    rows = [(c, t, C.ROLES[r], f"{c}.{t}") for c, roles in chats.items() for t, r in enumerate(roles)]
    rows += [rows[0], (99, None, None, None), (99, 1, "human", "hi"), (None, 0, "bot", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole, cut = (C.repair_conversations(table, n).toPandas() for n in (1000, 2))
    for c, roles in chats.items():
        best = min(cost_of(roles, s) for s in product(range(3), repeat=len(roles)) if s[-1] in C.ENDS)
        for found in (whole, cut):
            turns = found[found.conv_id == c].sort_values(["turn", "part"])
            given = turns[turns.action != "insert"]
            assert cost_of(roles, tuple(map(C.ROLES.index, given.role))) == best
            opened = [C.ROLES.index(r) for r in turns.role[turns.action != "merge"]]
            assert all(b in C.FOLLOWS[a] for a, b in zip([C.START, *opened], opened))
            assert [p.splitlines()[-1] for p in given.piece] == [f"{c}.{t}" for t in range(len(roles))]
    assert len(whole[whole.conv_id == 99].query("action != 'insert'")) == 2
    assert C.repair_conversations(table.limit(0)).count() == 0


def test_borders_are_cheapest_however_many_tables_combine(spark):
    draw = random.Random(6)
    roles = [draw.randrange(3) for _ in range(45)]
    rows = [({"conv_id": c}, i, C.stretch_costs([r]).ravel().tolist()) for c in (1, None) for i, r in enumerate(roles[: 45 if c else 7])]
    tables = spark.createDataFrame(rows, "chat struct<conv_id:long>, stretch long, costs array<double>")
    for n, chat in ((45, "chat.conv_id = 1"), (7, "chat.conv_id is null")):
        best = C.stretch_costs(roles[:n])[C.START, list(C.ENDS)].min()
        for most in (1000, 3):
            found = C.stretch_borders(tables, most).filter(chat).orderBy("stretch").collect()
            assert len(found) == n and found[0]["first"] == C.START and found[-1]["last"] in C.ENDS
            assert all(a["last"] == b["first"] for a, b in zip(found, found[1:]))
            assert cost_of(roles[:n], [r["last"] for r in found]) == best


def test_repairs_run_where_the_library_is_not_installed(tmp_path):
    sent = cloudpickle.dumps((C.repair_stretch, ([1, 1, 2], C.START, 2)))
    load = "import pickle, sys; f, given = pickle.load(sys.stdin.buffer); print(f(*given)); assert 'lapframe' not in sys.modules"
    clean = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", load], input=sent, capture_output=True, cwd=tmp_path, env=clean, check=True)
    assert done.stdout.decode().strip() == str(C.repair_stretch([1, 1, 2], C.START, 2))


def test_long_conversations_are_cut_by_rank(spark):
    # Made-up chat turns: most have no conversation and no number, or numbers that start again.
    draw = random.Random(5)
    rows = [(None, None, draw.choice(C.ROLES), f"{i:03}") for i in range(90)]
    rows += [(1, i % 3, draw.choice(C.ROLES), f"{i:03}") for i in range(60)] + [(2, 5000, "user", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    chat, given = F.struct("conv_id").alias("chat"), F.struct("turn", "text").alias("given")
    sizes = [(r["stretch"], len(r["given"])) for r in C.cut_stretches(table.select(chat, given), 7).filter("chat.conv_id is null").collect()]
    assert sorted(sizes) == [(i, 7) for i in range(12)] + [(12, 6)]
    found = C.repair_conversations(table, 7).toPandas()
    order = {"system": 1, "user": 2, "assistant": 3}
    for conv, number in [(None, None), (1, 0), (1, 1), (1, 2), (2, 5000)]:
        own = found[found.conv_id.isna() if conv is None else (found.conv_id == conv) & (found.turn == number)].sort_values("part")
        assert own.part.tolist() == list(range(len(own)))
        texts = [p.splitlines()[-1] for p in own[own.action != "insert"].piece]
        assert texts == [t for c, n, r, t in sorted((r for r in rows if r[:2] == (conv, number)), key=lambda r: (order[r[2]], r[3]))]


def test_mix_meets_targets_and_repeats(spark):
    draw = random.Random(1)
    sources = [draw.choice(["a", "a", "a", "a", "b", "c", None]) for _ in range(3000)] + ["empty"]
    texts = ["x " * draw.randrange(200) for _ in sources[:-1]] + [None]
    rows = documents(spark, texts, sources)
    plan = {r["source"]: r for r in mixing_plan(keyed_sizes(rows)).collect()}
    total = sum(r["source_size"] for r in plan.values())
    assert sum(r["target"] for r in plan.values()) == pytest.approx(total)
    assert all(r["target"] <= 3 * r["source_size"] + 1e-6 for r in plan.values())
    mixed = mix_sources(rows)
    assert mixed.columns == rows.columns
    taken = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.sum(F.size(F.array_remove(F.split("text", " "), ""))).alias("n")).collect()}
    for source, r in plan.items():
        assert taken.get(source, 0) == pytest.approx(r["target"], rel=0.02)
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3
    assert sorted(mixed.select("doc_id").collect()) == sorted(mix_sources(rows).select("doc_id").collect())
    assert mix_sources(rows.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(30))
def test_plan_fills_sequences_without_overlap(seed):
    draw = random.Random(seed)
    counts = {draw.randrange(1, 101): draw.randrange(1, 30) for _ in range(draw.randrange(1, 40))}
    plan = PackingPlan(counts, 100)
    filled = defaultdict(list)
    for length, runs in plan.runs.items():
        for (rank, first, offset), (end, *_) in zip(runs, [*runs[1:], (counts[length],)]):
            for i in range(end - rank):
                filled[first + i].append((offset, length))
    assert sorted(length for s in filled.values() for _, length in s) == sorted(n for n, c in counts.items() for _ in range(c))
    for held in filled.values():
        ends = [0, *np.cumsum([n for _, n in sorted(held)])]
        assert [offset for offset, _ in sorted(held)] == ends[:-1] and ends[-1] <= 100
    # No packing needs fewer than the total length fills, nor fewer than there are pieces of over half a sequence.
    least = max(-(-sum(n * c for n, c in counts.items()) // 100), sum(c for n, c in counts.items() if n > 50))
    assert least <= len(filled) == plan.sequences <= 11 * least / 9 + 1


def test_tokens_equal_the_tokenizer_and_pack_whole(spark):
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(TOKENIZER)
    texts = [None, "", "Hello  world\n\n\n x<|endoftext|>y", "é\xa0ß 日本 'll", "a" * 5000, "word " * 3000, "b"]
    rows = documents(spark, texts)
    pieces = tokenize_pieces(rows.unionByName(rows.filter("doc_id = 6")), TOKENIZER, 256)
    packed = pack_pieces(pieces, 256).toPandas()
    for i, text in enumerate(texts):
        ids = exact.encode(text or "", add_special_tokens=False).ids + [0]
        own = packed[packed.doc_id == i].sort_values("piece")
        assert np.concatenate(own.ids.tolist()).tolist() == ids * (2 if i == 6 else 1)
        assert all(n == 256 for n in own.length[1:]) or i == 6
    for _, held in packed.groupby("sequence_id"):
        held = held.sort_values("offset")
        assert held.offset.tolist() == [0, *held.length.cumsum()[:-1]] and held.length.sum() <= 256
    digest = tokenize_pieces(rows, TOKENIZER, 256, digest=True).filter("doc_id = 3").first()
    ids = np.array(exact.encode(texts[3], add_special_tokens=False).ids + [0], dtype="<u4")
    assert digest["ids_crc32"] == zlib.crc32(ids.tobytes())
    assert pack_pieces(pieces.limit(0), 256).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline_runs(spark, data_root, folder):
    packed = corpus_pipeline.run(spark, str(data_root / folder))
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 2048").count() == 0
    assert packed.count() > 100
