"""Quality rules: text statistics and a learned decision list, in Spark expressions only.

The statistics are array and string functions over the whole text.  Sequential covering learns
threshold conjunctions for low quality from labelled statistics: Spark counts the labelled rows
in a fixed grid of threshold cells, and the rules grow and are pruned on that grid.  The result is
an ordered list of Spark conditions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import new_folder

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Shares that rules test, each from the counts of one text.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "echo_share": "n_echo_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
}
Condition = tuple[str, str, float]


def text_statistics(docs: DataFrame, window: int = 5, keep: tuple[Column | str, ...] = ("doc_id",)) -> DataFrame:
    """The columns in `keep` and counts of each text; a null text has no words.

    n_words; word_chars, code points in words; n_symbols; n_lines, lines with a word;
    n_dup_lines, those equal to an earlier one; n_echo_words, words equal to the one before;
    n_repeat_words, words in windows of `window` words that the text holds more than once.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, "[ \\x09-\\x0D]+", -1), lambda w: w != "")
    lines = F.filter(F.split(text, "\n", -1), lambda s: F.rtrim(F.translate(s, SPACE, "      ")) != "")
    spaces = F.length(text) - F.length(F.translate(text, SPACE, ""))
    base = docs.select(
        *keep, F.transform(words, lambda w: F.xxhash64(w)).alias("_words"), lines.alias("_lines"),
        (F.length(text) - spaces).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"))
    kept = base.columns[:len(keep)]
    hashes, last = F.col("_words"), F.size("_words") - window
    base = base.withColumns({
        "_windows": F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
            *(hashes[i + k] for k in range(window))))).otherwise(F.array().cast("array<bigint>")),
        "n_words": F.size("_words").cast("long"), "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_echo_words": F.size(F.filter(hashes, lambda w, i: (i > 0) & (w == F.get(hashes, i - 1)))).cast("long")})
    # Sorting (window, place) puts equal windows side by side; most texts have none and skip it.
    ordered = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(
        F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    base = base.withColumn("_ordered", ordered)
    pairs = F.col("_ordered")
    again = F.sort_array(F.transform(F.filter(pairs, lambda p, i: (
        ((i > 0) & (F.get(pairs, i - 1)["h"] == p["h"])) | F.coalesce(F.get(pairs, i + 1)["h"] == p["h"], F.lit(False)))),
        lambda p: p["i"]))
    covered = F.aggregate(again, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda a, i: F.struct(
        (a["n"] + i + window - F.greatest(a["end"], i)).alias("n"), (i + window).alias("end")), lambda a: a["n"])
    return base.select(*kept, "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_echo_words",
                       F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def learn_rules(labelled: DataFrame, precision: float = 0.95, least: int = 3) -> list[list[Condition]]:
    """An ordered list of conjunctions that mark low quality.

    `labelled` has the text statistics, doc_id and quality (1 good, 0 bad).  Two thirds of its rows
    grow rules, the rest prune and accept them: a rule stays if at least `precision` of what it
    covers there is bad and it covers `least` bad rows overall.  Without labels the list is empty.
    """
    shares = labelled.where("quality in (0, 1)").selectExpr(
        "quality", "coalesce(crc32(cast(doc_id as string)) % 3 = 0, false) as checks",
        *(f"{expression} as {name}" for name, expression in FEATURES.items()))
    levels = F.array(*map(F.lit, (0.02, 0.1, 0.25, 0.5, 0.9, 0.99, 0.999)))
    found = shares.groupBy("quality").agg(*(F.percentile_approx(n, levels, 10000).alias(n) for n in FEATURES)).collect()
    quantiles = {r["quality"]: r for r in found}
    if set(quantiles) != {0, 1}:
        return []
    # Where bad texts begin and where good ones end: up to 7 thresholds for each share.
    cuts = {name: sorted({*quantiles[0][name][:4], *quantiles[1][name][4:]}) for name in FEATURES}
    bins = [sum((F.when(F.col(name) > cut, 1).otherwise(0) for cut in cuts[name]), F.lit(0)).alias(name) for name in FEATURES]
    cells = [(tuple(r[name] for name in FEATURES), r["checks"], r["bad"], r["good"]) for r in shares.select(
        *bins, "checks", "quality").groupBy(*FEATURES, "checks").agg(
        F.sum(1 - F.col("quality")).alias("bad"), F.sum("quality").alias("good")).collect()]
    return _cover(cells, cuts, precision, least)


def _cover(cells: list, cuts: dict[str, list[float]], precision: float, least: int) -> list[list[Condition]]:
    names = list(FEATURES)
    choices = [(k, op, b) for k, name in enumerate(names) for b in range(len(cuts[name])) for op in (">", "<=")]
    fits = lambda cell, rule: all((cell[0][k] > b) == (op == ">") for k, op, b in rule)

    def tally(rule: list, checks: bool | None) -> tuple[int, int]:
        met = [c for c in cells if (checks is None or c[1] == checks) and fits(c, rule)]
        return sum(c[2] for c in met), sum(c[3] for c in met)

    def worth(rule: list, checks: bool | None) -> float:
        bad, good = tally(rule, checks)
        return (bad - good) / (bad + good) if bad + good else -1.0

    rules = []
    while True:
        rule: list = []
        while True:  # grow: the condition that keeps most bad rows at the highest purity
            bad, good = tally(rule, False)
            if not good or not bad:
                break
            purity = bad / (bad + good)
            gains = [(p * (p / (p + n) - purity), -i) for i, c in enumerate(choices)
                     for p, n in [tally([*rule, c], False)] if p]
            gain, at = max(gains, default=(0, 0))
            if gain <= 1e-9:
                break
            rule.append(choices[-at])
        while len(rule) > 1 and worth(rule[:-1], True) >= worth(rule, True):
            rule.pop()
        bad, good = tally(rule, True)
        everywhere = tally(rule, None)
        if not rule or everywhere[0] < least or min(bad, everywhere[0]) < precision * (bad + good) \
                or everywhere[0] < precision * sum(everywhere):
            return rules
        rules.append([(names[k], op, float(cuts[names[k]][b])) for k, op, b in rule])
        cells = [c for c in cells if not fits(c, rule)]


def verdict(rules: list[list[Condition]]) -> Column:
    """Keep (true) unless a rule of the list marks the statistics."""
    out = F.lit(True)
    for rule in reversed(rules):
        met = F.lit(True)
        for name, op, cut in rule:
            share = F.expr(FEATURES[name])
            met = met & (share > cut if op == ">" else share <= cut)
        out = F.when(met, False).otherwise(out)
    return out


def judged(statistics: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """base_failed: under 10 words, or over a fifth in repeated windows.  kept: neither that nor a rule."""
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return statistics.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & verdict(rules))


def measured_rules(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, list[list[Condition]]]:
    """The written statistics of all `docs`, and the rules learned from the labelled ones."""
    folder = new_folder(spark, "statistics")
    text_statistics(docs).write.parquet(folder)
    statistics = spark.read.parquet(folder)
    return statistics, learn_rules(statistics.join(labels.select("doc_id", "quality"), "doc_id"))


def judge_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, the statistics, base_failed and kept for every row of `docs`.

    Repeated ids stay repeated rows; a label counts once for each row of its document.
    """
    return judged(*measured_rules(spark, docs, labels))


def with_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` that are kept, with all their columns."""
    rules = measured_rules(spark, docs, labels)[1]
    # The row number keeps the optimiser from moving the statistics into the filter, where each
    # condition would compute them again.
    rows = text_statistics(docs, keep=(F.struct("*").alias("_document"),)).withColumn("_row", F.monotonically_increasing_id())
    return judged(rows, rules).where("kept and _row >= 0").select("_document.*")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics and verdict of every document, with rules learned from the quality labels."""
    found = judge_quality(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
