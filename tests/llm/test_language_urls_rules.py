"""Language identification on held-out rows, address rules and statistics against plain Python."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from shoplake.llm.language import document_languages, learn_languages, predict_languages
from shoplake.llm.qualityrules import judge_quality, learn_rules, text_statistics
from shoplake.llm.urlfilter import RULES, judge_urls, rule_table


def test_languages_of_held_out_documents(spark, sf01):
    found = document_languages(spark, sf01).where("held_out")
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    right, total = found.join(docs, "doc_id").agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 100 and right >= 0.97 * total


def test_language_of_odd_texts(spark):
    learned = spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de"), ("x", None), (None, "en")],
                                    "text string, lang string")
    rows = [(1, None, 9.0), (2, "", 9.0), (3, "123 !?", 9.0), (4, "the dog " * 9000, 9.0), (4, "der hund", 9.0), (None, "und die", 9.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    got = predict_languages(spark, docs, learn_languages(learned)).collect()
    assert [r["lang_pred"] for r in got] == ["und", "und", "und", "en", "de", "de"]
    assert all(0 <= r["score"] <= 1 for r in got)
    nothing = learn_languages(learned.where("false"))
    assert {r["lang_pred"] for r in predict_languages(spark, docs, nothing).collect()} == {"und"}


def plain_judgement(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url[url.index("://") + 3:]
    host = re.match(r"[^/?#]*", rest).group()
    path = re.match(r"[^?#]*", rest[len(host):]).group()
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = [(len(rule), rule, v) for v, rule in RULES for h, p in [(rule[:rule.index("/")], rule[rule.index("/"):])]
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, None, "allow"))
    return host, path, best[1], best[2]


def test_urls_against_plain_rules(spark):
    hosts = ["example.org", "A.Example.ORG", "org", "x.com", "badexample.org", "com", "", "É.org", "a..org", "net"]
    paths = ["", "/", "/es", "/es/", "/en/1", "/en/12?x=/es/", "/fr/#a", "/de/x", "?q", "#f", "//es/"]
    urls = [None, "", "no scheme/org/", "http:/org/", *(f"https://{h}{p}" for h in hosts for p in paths), "http://org/\nx", "x://org/" + "y" * 5000]
    pages = spark.createDataFrame([(i // 2, u, "clash") for i, u in enumerate([*urls, urls[5]])], "page_id long, url string, rule string")
    got = judge_urls(pages, rule_table(spark, RULES)).collect()
    assert len(got) == len(urls) + 1
    for r in got:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == plain_judgement(r["url"]), r["url"]


def plain_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [s for s in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", s)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_statistics_against_plain_python(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t ", "a", "a b c d", "a a a a a a", "\x0b\x0c\r", "x\n\nx\n x\nx", "é# $%\xa0& | <b>"]
    texts += ["".join(rng.choice(["a", "b", "c", "dd", "é"]) + rng.choice([" ", "\n", " ", "\t", "  ", "#"])
                      for _ in range(rng.randint(0, 120))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    for r in text_statistics(docs).collect():
        got = tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
        assert got == plain_statistics(texts[r["doc_id"]]), repr(texts[r["doc_id"]])


def test_learned_rules_find_junk_and_keep_clean_text(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8)))
    clean = [" ".join(word() for _ in range(60)) for _ in range(120)]
    junk = [" ".join(word() + "###" for _ in range(60)) for _ in range(30)]
    rows = [(i, t) for i, t in enumerate(clean + junk)]
    docs = spark.createDataFrame([*rows, (None, "x"), (5, clean[5])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(0, 150, 2)], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in judge_quality(spark, docs, labels).collect()}
    assert [kept[i] for i in range(150)] == [True] * 120 + [False] * 30
    assert learn_rules(text_statistics(docs).join(labels.where("false"), "doc_id")) == []
