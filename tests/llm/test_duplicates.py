"""Near copies and repeated passages against brute force on small made-up texts."""

import random
from collections import Counter, defaultdict

import numpy as np
import zstandard
from pyspark.sql import functions as F

from shoplake.llm.nearcopies import connected_groups, links_in_buckets, near_copy_classes, signatures, without_near_copies
from shoplake.llm.repeats import deep_shallow_sort, remove_repeats, without_repeats


def bag(text):
    words = (text or "").split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))) if words else Counter()


def alike(a, b):
    both, total = sum((a & b).values()), sum(a.values()) + sum(b.values())
    return (total == 0) or both >= 0.8 * (total - both)


def edited(rng, words, times):
    words = list(words)
    for _ in range(times):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_classes_equal_brute_force(spark, tmp_path):
    rng = random.Random(8)
    texts = [None, "", " \n", "one", "one", "a b c", "a b  c", "x " * 400, "x " * 380, "x " * 200]
    for _ in range(6):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.randint(60, 400))]
        texts += [edited(rng, base, rng.randint(0, 9)) for _ in range(12)]
    docs = spark.createDataFrame([(None if i == 4 else i, t, "clash") for i, t in enumerate([*texts, texts[-1]])],
                                 "doc_id long, text string, class_id string").repartition(3)
    bags, group = [bag(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and alike(bags[i], bags[j]):
                group = [group[j] if g == group[i] else g for g in group]
    got = {r["doc_id"] if r["doc_id"] is not None else 4: r["class_id"] for r in near_copy_classes(spark, docs).select("_key.doc_id", "class_id").collect()}
    pairs = {(group[i], got[i]) for i in range(len(texts))}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
    kept = without_near_copies(spark, docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert near_copy_classes(spark, docs.where("false")).count() == 0


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    runs = rng.integers(0, 2**63, 300).astype(np.uint64)
    a, b = rng.integers(1, 20, 300), rng.integers(1, 20, 300)
    found = signatures(np.repeat([0, 1], 300), np.r_[runs, runs], np.r_[a, b], 2, 4000)
    want = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs((found[0] == found[1]).mean() - want) < 0.04


def test_large_buckets_are_compared_in_blocks(spark):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    rng = random.Random(4)
    base = [f"w{rng.randrange(40)}" for _ in range(150)]
    texts = [edited(rng, base, rng.randint(1, 6)) for _ in range(70)] + ["again " * n for n in (40, 44, 60)]
    group = [0 if i < 30 else i for i in range(len(texts))]
    pack = zstandard.ZstdCompressor().compress
    packed = spark.createDataFrame([(i, pack(t.encode())) for i, t in enumerate(texts)], "bag long, packed binary")
    members = spark.createDataFrame([(band, i, g, sum(bag(texts[i]).values())) for band in (1, 2) for i, g in enumerate(group)],
                                    "band long, bag long, group long, weight long")
    want = list(group)
    for i in range(len(texts)):
        for j in range(i):
            if want[i] != want[j] and alike(bag(texts[i]), bag(texts[j])):
                want = [min(want[i], want[j]) if g in (want[i], want[j]) else g for g in want]
    assert 5 < len(set(want)) < 40
    for most in (256, 8):
        found = {r["node"]: r["group"] for r in connected_groups(links_in_buckets(members, packed, 0.8, most)).collect()}
        assert [found.get(g, g) for g in group] == want
    assert links_in_buckets(members.where("group = 0"), packed, 0.8).count() == 0


def test_long_chains_become_one_group(spark):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    groups = {r["node"]: r["group"] for r in connected_groups(links).collect()}
    assert groups == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_deep_shallow_order_equals_sorted():
    rng = random.Random(1)
    for _ in range(300):
        strings = [("ab" * 12)[:rng.randint(0, 24)].encode() + bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 9)))
                   for _ in range(rng.randint(1, 30))]
        order, shared = deep_shallow_sort(strings)
        assert [strings[i] for i in order] == sorted(strings)
        for k in range(1, len(order)):
            a, b = strings[order[k - 1]], strings[order[k]]
            assert shared[k] == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def brute(texts, length):
    seen, out = Counter(), []
    data = [(t or "").encode() for t in texts]
    for d in data:
        seen.update(d[i:i + length] for i in range(len(d) - length + 1))
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = True
        out.append(bytes(np.frombuffer(d, np.uint8)[~gone]))
    return out


def test_repeats_equal_brute_force(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdé ") for _ in range(rng.randint(1, 9)))
    passages = ["".join(word() for _ in range(20)) for _ in range(4)]
    texts = [None, "", "a" * 500, "ab" * 30, passages[0], passages[0]]
    texts += ["".join(rng.choice(passages)[rng.randint(0, 30):rng.randint(40, 99)] if rng.random() < 0.4 else word()
                      for _ in range(rng.randint(1, 30))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int").repartition(3)
    want = brute(texts, 40)
    for together in (10_000, 2):  # sorted contexts, and counted windows for all larger anchors
        got = {r["doc_id"]: bytes(r["kept"]) for r in remove_repeats(spark, docs, 40, together).collect()}
        assert [got[i] for i in range(len(texts))] == want
    cut = {r["doc_id"]: r for r in without_repeats(spark, docs, 40).collect()}
    assert all(cut[i]["text"] == want[i].decode("utf-8", "ignore") and cut[i]["n_chars"] == len(cut[i]["text"]) for i in cut)
    assert remove_repeats(spark, docs.where("false"), 40).count() == 0
