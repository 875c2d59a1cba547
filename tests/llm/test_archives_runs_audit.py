import gzip
import hashlib
import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from shoplake.llm.archives import archive_records, read_archives, with_originals, write_archives
from shoplake.llm.filteraudit import filter_audit, orders_through
from shoplake.llm.periodicruns import collapse_runs, periodic_runs, run_report
from shoplake.session import new_folder

PAGES = "page_id long, url string, html string, record_id string"


def _archived(spark, rows):
    folder = new_folder(spark, "test-archives")
    write_archives(spark, spark.createDataFrame(rows, PAGES), folder)
    found = with_originals(read_archives(spark, folder)).collect()
    return folder, {(r.page_id, r.target_uri): (r.record_type, r.payload_bytes, r.payload_digest, r.refers_to) for r in found}, len(found)


def test_equal_payloads_are_stored_once(spark):
    page, short = "<p>é\r\n\r\nWARC/1.1\r\nWARC-Type: response</p>" * 4, "x" * 99
    rows = [(5, "http://b/ x\ny", page, "own"), (2, "http://a/", page, None), (9, None, page, None), (3, "c", short, None),
            (4, "d", short, None), (6, "e", None, None), (7, "f", "", None), (None, "g", page, None), (8, "h", "z" * 100, None)]
    folder, got, n = _archived(spark, rows)
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    size = len(page.encode())
    assert n == len(rows) and got == {
        (2, "http://a/"): ("response", size, digest(page), None),
        (5, "http://b/%20x%0Ay"): ("revisit", size, digest(page), 2),
        (9, None): ("revisit", size, digest(page), 2), (None, "g"): ("revisit", size, digest(page), 2),
        (3, "c"): ("response", 99, digest(short), None), (4, "d"): ("response", 99, digest(short), None),
        (6, "e"): ("response", 0, digest(""), None), (7, "f"): ("response", 0, digest(""), None),
        (8, "h"): ("response", 100, digest("z" * 100), None)}
    text = b"".join(r.content for r in spark.read.format("binaryFile").load(folder).collect())
    assert text.count(page.encode()) == 1
    records = list(archive_records(text))
    assert len({f["warc-record-id"] for f, _ in records}) == len(rows)
    by_member = b"".join(gzip.compress(b"WARC/1.1\r\nContent-Length: 3\r\n\r\n" + b + b"\r\n\r\n") for b in (b"one", b"\r\n\r"))
    assert [b for _, b in archive_records(by_member)] == [b"one", b"\r\n\r"]
    with pytest.raises(ValueError):
        list(archive_records(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort"))


def test_repeated_and_missing_pages(spark):
    same = (1, "u", "y" * 200, None)
    assert _archived(spark, [same, same])[1:] == ({(1, "u"): ("response", 200, hashlib.sha256(b"y" * 200).hexdigest(), None)}, 2)
    assert _archived(spark, [])[2] == 0


def _brute_runs(words):
    found, n = set(), len(words)
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(24, 3 * q) and not any((i, j - i + q) == (s, k) for s, k, _ in found):
                found.add((i, j - i + q, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _word_lists():
    rng = random.Random(5)
    yield []
    yield ["a"] * 23
    yield ["a"] * 24
    yield ["a"] * 500
    for trial in range(150):
        out = []
        for _ in range(rng.randint(1, 5)):
            period = [rng.choice("abcd") if trial % 2 else str(rng.randrange(40)) for _ in range(rng.randint(1, 60 if trial % 3 else 7))]
            out += (period * rng.randint(1, 6))[:rng.randint(1, 300)] + [str(rng.random()) for _ in range(rng.randint(0, 3))]
        yield out


def test_runs_equal_a_comparison_at_every_distance():
    lists = list(_word_lists())
    codes = {w: len(lists) + i for i, w in enumerate({w for t in lists for w in t})}
    words = np.array([c for i, t in enumerate(lists) for c in (*map(codes.get, t), i)], np.int64)
    sizes = np.array([len(t) + 1 for t in lists])
    starts = np.cumsum(sizes) - sizes
    got = periodic_runs(words, sizes)
    owner = np.searchsorted(starts, got[:, 0], side="right") - 1
    for i, text in enumerate(lists):
        mine = got[owner == i] - [starts[i], 0, 0]
        assert [tuple(r) for r in mine.tolist()] == _brute_runs(text), text


def test_run_report(spark):
    texts = {i: " ".join(t) for i, t in enumerate(itertools.islice(_word_lists(), 40))} | {
        100: None, 101: "\x0b\f \n", 102: "né e\t" * 30 + "end", 103: " ".join(map(str, range(3000))) + " p q r" * 9000}
    docs = spark.createDataFrame([(i, t, "fr") for i, t in texts.items()], "doc_id long, text string, runs string")
    got = {r.doc_id: tuple(r)[1:] for r in run_report(docs).collect()}
    assert len(got) == len(texts)
    for i, text in texts.items():
        words = (text or "").encode().split()
        runs = _brute_runs(words) if i != 103 else [(3000, 27000, 3)]
        gone = {w for s, n, q in runs for w in range(s + q, s + n)}
        left = b" ".join(w for k, w in enumerate(words) if k not in gone)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2])) if runs else (None, None, None)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()
        assert got[i] == (len(runs), *best, 1000 * best[1] // best[2] if runs else None,
                          hashlib.sha256(lines).hexdigest(), hashlib.sha256(left).hexdigest()), i
    assert collapse_runs(docs.where("false")).count() == 0


def test_orders_through_each_step_add_up():
    for n in (1, 3, 5):
        ways = orders_through(n)
        orders = list(itertools.permutations(range(n)))
        assert ways == {(s, f): sum(sum(1 << g for g in o[:o.index(f)]) == s for o in orders) for s, f in ways}


def test_filter_audit_equals_applying_every_order(spark):
    long = " ".join(f"w{i}" for i in range(250))
    texts = ["", None, long, long, long + " $", long.upper(), "w " * 300, "w " * 300, "ABC", "ABC", long + "|", "é" * 40, long]
    docs = [(i, t, ["en", None, "fr"][i % 3], "x") for i, t in enumerate(texts)]
    labels = [(i, i % 2, int(i % 4 == 0)) for i in range(0, 13) if i % 5] + [(99, 1, 1)]
    got = filter_audit(spark, spark.createDataFrame(docs, "doc_id long, text string, lang string, failed string"),
                       spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    marks = {i: (q, t) for i, q, t in labels}
    fails = {}
    for i, text, _, _ in docs:
        text = text or ""
        w = text.split()
        fails[i] = {f for f, bad in {
            "A": len(w) < 200, "B": 100 * len(set(w)) < 50 * len(w), "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text),
            "D": bool(set(text) & set("#$%&*|")), "E": any((t or "") == text for t in texts[:i])}.items() if bad}
    want = set()
    for part in ("en", "", "fr"):
        ids = [i for i, _, lang, _ in docs if (lang or "") == part]
        rows, total = [], dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = list(ids)
            for step, f in enumerate(order, 1):
                gone = [i for i in left if f in fails[i]]
                redundant = sum(f in fails[i] for i in ids if i not in left)
                left = [i for i in left if i not in gone]
                total[f] += len(gone)
                rows.append((f, part, "".join(order), step, len(left), len(gone), redundant, sum(fails[i] == {f} for i in ids),
                             sum(marks.get(i, (0, 0))[0] for i in gone), sum(marks.get(i, (0, 0))[1] for i in gone)))
        want |= {(*r[1:], total[r[0]]) for r in rows}
    got_rows = [tuple(r) for r in got.collect()]
    assert len(got_rows) == 3 * 600 and set(got_rows) == want
    assert filter_audit(spark, spark.createDataFrame([], "doc_id long, text string, lang string"),
                        spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
