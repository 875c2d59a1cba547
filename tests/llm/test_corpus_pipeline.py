"""Stages of the corpus pipeline on small tables."""

from corpus_pipeline import known_language, no_repeated_passages


def test_only_passages_of_more_than_fifty_words_are_cut(spark):
    # Made-up texts: numbered words of eight letters, so that 40 of them take 359 bytes.
    words = lambda name, n: " ".join(f"{name}{i:04d}" for i in range(n))
    short, long, dense = words("shor", 40), words("long", 60), "".join(chr(0x4E00 + 7 * i) for i in range(90))
    texts = [f"{words(f'own{i}', 30)} {short} {words(f'mid{i}', 30)} {long} {words(f'end{i}', 30)} {dense}" for i in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in no_repeated_passages(spark, docs, "").collect():
        assert short in r["text"] and "long0030" not in r["text"] and dense[40] not in r["text"]
        assert words(f"mid{r['doc_id']}", 29) in r["text"]


def test_texts_stay_if_no_language_is_named(spark):
    docs = spark.createDataFrame([(1, "Some words.", None), (2, "été", None), (3, "12 + 3", None), (4, "", None), (5, None, None)],
                                 "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in known_language(spark, docs, "").collect()} == {1, 2}


def test_short_words_count_as_words(spark):
    passage = "".join(chr(0x4E00 + 7 * i) for i in range(60))
    texts = [f"{i} " + " ".join(f"own{i}{k:05d}" for k in range(40)) + f" {passage} end{i}" for i in range(2)]
    letters = " ".join("abcdefghijklmnopqrstuvwxyz"[i * i % 26] for i in range(60))
    texts += [f"{t[:300]} {letters} {i}" for i, t in enumerate(texts)]
    left = no_repeated_passages(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "").collect()
    assert len(left) == 4 and not any(letters in r["text"] for r in left)


def test_columns_of_the_documents_stay(spark):
    docs = spark.createDataFrame([(1, "Some words.", "en", 7.5, "mine"), (2, "12", "en", 1.0, "x")],
                                 "doc_id long, text string, lang string, score double, lang_pred string")
    assert [tuple(r) for r in known_language(spark, docs, "").collect()] == [(1, "Some words.", "en", 7.5, "mine")]
