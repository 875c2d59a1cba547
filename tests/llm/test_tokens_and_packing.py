"""Token round trips against the tokenizers library; packing against its capacities."""

import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from shoplake.llm.packing import Capacity, pack, plan_packing, token_pieces
from shoplake.llm.tokens import Encoder, decode_ids, encode_texts, sufficient_lookahead, vocabulary_path

PARTS = [" ", "  ", "\n", "a", "the", "é", "²", "Ⅷ", "\x1c", "\x85", "\xa0", "'s", "###", "😀", "中文", "<|endoftext|>",
         "ing", "aaaa", "-----", "\t", "_", "\x00"]


def made_up_texts(n, seed=3):
    rng = random.Random(seed)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 60))) for _ in range(n)]
    return [None, "", "x" * 9000, "ab" * 5000, "é" * 3000, *texts, texts[0]]


def test_round_trip_equals_the_library(spark):
    library = Tokenizer.from_file(vocabulary_path())
    texts = made_up_texts(300)
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = encode_texts(spark, docs.withColumnRenamed("ids", "other"), vocabulary_path(), keep=("doc_id", "text"))
    rows = decode_ids(spark, encoded.withColumnRenamed("text", "given"), vocabulary_path(), ("given", "ids")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = library.encode(r["given"] or "", add_special_tokens=False).ids
        assert r["ids"] == want and r["text"] == library.decode(want, skip_special_tokens=False) == (r["given"] or "")


def test_stream_emits_the_same_tokens_at_any_window():
    tool = Encoder(open(vocabulary_path()).read())
    rng = random.Random(5)
    for _ in range(60):
        word = "".join(rng.choice(["a", "th", "ing", "er", "A", "ion", "é", "aaa"]) for _ in range(900)).encode()
        whole = tool._merged([tool._byte_id[b] for b in word])
        assert list(tool.stream(word, 1)) == list(tool.stream(word, 300)) == whole


def test_lookahead_follows_chains_of_merges():
    # (b, c) can undo (a, b)'s chance, and nothing builds on it.
    assert sufficient_lookahead([(b"b", b"c"), (b"a", b"b")]) == 2
    assert sufficient_lookahead([(b"a", b"b"), (b"c", b"d")]) == 1


def test_pieces_cover_documents_and_sequences_hold_them(spark):
    library = Tokenizer.from_file(vocabulary_path())
    docs = spark.createDataFrame(list(enumerate(made_up_texts(200))), "doc_id long, text string").repartition(4)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = pack(spark, token_pieces(spark, docs, vocabulary_path(), 64), Capacity(64)).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    for doc_id, text in texts.items():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = sorted(by_doc[doc_id], key=lambda r: r["piece"])
        assert [p["piece"] for p in pieces] == list(range(len(pieces)))
        assert all(p["length"] == 64 for p in pieces[1:]) and sum(p["length"] for p in pieces) == len(ids)
        for p in pieces:
            assert p["ids_crc32"] == zlib.crc32(ids[p["start"]:p["start"] + p["length"]].tobytes())
    for held in by_sequence.values():
        end = 0
        for r in sorted(held, key=lambda r: r["offset"]):
            assert r["offset"] == end
            end += r["length"]
        assert end <= 64
    assert len(by_sequence) <= 1.02 * sum(r["length"] for r in rows) / 64 + 1


def test_plan_respects_every_capacity_and_is_tight():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 1025, 30000)
    counts = dict(zip(*np.unique(lengths, return_counts=True)))
    for score in ("norm", "dot"):
        for capacity in (Capacity(), Capacity(1024, 3, 700_000) if score == "norm" else Capacity(1024, 5)):
            if capacity.cost:
                counts = {n: c for n, c in counts.items() if n * n <= capacity.cost}
            plan = plan_packing(counts, capacity, score)
            used = defaultdict(list)
            for i, length in enumerate(plan["length"]):
                same = i + 1 < len(plan["length"]) and plan["length"][i + 1] == length
                end = plan["first"][i + 1] if same else counts[length]
                for k in range(end - plan["first"][i]):
                    used[plan["sequence"][i] + k].append((plan["offset"][i], length))
            for held in used.values():
                sizes = [length for _, length in sorted(held)]
                assert [offset for offset, _ in sorted(held)] == [sum(sizes[:k]) for k in range(len(sizes))]
                assert ([sum(sizes), len(sizes), sum(n * n for n in sizes)] <= capacity.vector()).all()
            if capacity == Capacity() and score == "norm":
                assert len(used) <= 1.005 * lengths.sum() / 1024 + 1


def test_empty_table_packs_to_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack(spark, token_pieces(spark, empty, vocabulary_path())).count() == 0


def test_long_blanks_are_packed_like_the_library_encodes_them(spark):
    text = "a" + " " * 1_000_000 + "b"
    docs = spark.createDataFrame([(1, text, 5), (2, " \n" * 3000, 6)], "doc_id long, text string, offset int")
    pieces = token_pieces(spark, docs, vocabulary_path())
    placed = pack(spark, pieces.withColumn("offset", pieces["length"]).withColumn("sequence_id", pieces["length"])).collect()
    library = Tokenizer.from_file(vocabulary_path())
    for r in docs.collect():
        mine = sorted((p for p in placed if p["doc_id"] == r["doc_id"]), key=lambda p: p["piece"])
        ids = np.array([*library.encode(r["text"], add_special_tokens=False).ids, 2], "<u4")
        assert [p["ids_crc32"] for p in mine] == [zlib.crc32(ids[p["start"]:p["start"] + p["length"]]) for p in mine]
        assert sum(p["length"] for p in mine) == len(ids)
