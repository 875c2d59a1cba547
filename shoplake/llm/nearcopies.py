"""Near copies of documents: BagMinHash signatures, banding and verified multiset overlap.

A document is the multiset of its five-word runs.  Each run spawns Poisson points over time and
over the weight axis, which is cut into intervals of doubling length; a run with count w keeps
the points below w.  The earliest point in each signature slot then agrees between two documents
with exactly the probability of their weighted Jaccard similarity.

Equal multisets collapse first.  Bands of the signature bring similar ones together; in every
bucket they are compared with one leader, and only where a bucket still holds several groups are
the members of different groups compared with each other, in blocks of texts.  Texts that share too
few of their runs with any other one are left out there.
Every link is verified on the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.textbuffers import PrefixHash, buffers, mix, text_slices
from shoplake.session import new_folder

WORDS, SIMILARITY = 5, 0.8
BANDS, ROWS = 40, 7
#: One bit of each of these slots is kept to rule out pairs before their texts are read.
BITS = 256
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def word_runs(data: np.ndarray, offsets: np.ndarray, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of each run of `words` words; a shorter text is one run of all its words."""
    if len(data) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    solid = ~_SPACE[data]
    starts = np.flatnonzero(solid & (np.r_[True, ~solid[:-1]] | edge[:-1]))
    ends = np.flatnonzero(solid & (np.r_[~solid[1:], True] | edge[1:])) + 1
    hashes = PrefixHash(data).of(starts, ends)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    counts = np.bincount(rows, minlength=len(offsets) - 1)
    first = np.r_[0, np.cumsum(counts)]
    at = np.arange(len(starts)) - first[rows]
    use = at <= np.maximum(counts[rows] - words, 0)
    begin, run = np.flatnonzero(use), np.zeros(int(use.sum()), np.uint64)
    padded = np.r_[hashes, np.zeros(words, np.uint64)]
    for k in range(words):
        run = mix(run + np.where(at[begin] + k < counts[rows[begin]], padded[begin + k], np.uint64(k + 1)))
    return rows[begin], run


def multisets(rows: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, run, count), sorted by row and run."""
    order = np.lexsort((runs, rows))
    rows, runs = rows[order], runs[order]
    new = np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1]) | (runs[1:] != runs[:-1])]) if len(rows) else np.zeros(0, int)
    return rows[new], runs[new], np.diff(np.r_[new, len(rows)])


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def signatures(rows: np.ndarray, runs: np.ndarray, counts: np.ndarray, n: int, slots: int = BANDS * ROWS) -> np.ndarray:
    """Time of the earliest point per row and slot; infinite for rows without runs."""
    found = np.full(n * slots, np.inf)
    total = np.bincount(rows, counts, n)
    todo = total > 0
    horizon = slots / np.maximum(total, 1) * (np.log(slots) + 3)
    while todo.any():
        low, high = 0, 1
        while True:
            use = todo[rows] & (counts > low)
            if not use.any():
                break
            row, seed, weight = rows[use], mix(runs[use] + np.uint64(high)), counts[use]
            time = np.zeros(len(row))
            while len(row):
                seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
                time = time - np.log(_uniform(seed)) / (high - low)
                early = time <= horizon[row]
                row, seed, weight, time = row[early], seed[early], weight[early], time[early]
                place = mix(seed ^ np.uint64(0xD6E8FEB86659FD93))
                below = low + _uniform(place) * (high - low) < weight
                slot = (mix(place) % np.uint64(slots)).astype(np.int64)
                np.minimum.at(found, (row * slots + slot)[below], time[below])
            low, high = high, high * 2
        # A slot that stayed empty needs a longer look at its document.
        todo = todo & ~np.isfinite(found.reshape(n, slots)).all(axis=1)
        horizon = horizon * 2
    return found.reshape(n, slots)


def _sketch(docs: DataFrame) -> DataFrame:
    """Per row of `docs`: _row, bag (hash of the multiset), weight, bits, bands, packed text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in text_slices(batches):
            data, offsets = buffers(batch.column("text"))
            n = batch.num_rows
            rows, runs, counts = multisets(*word_runs(data, offsets))
            bag = np.zeros(n, np.uint64)
            np.add.at(bag, rows, mix(runs ^ mix(counts.astype(np.uint64))))
            marks = mix(signatures(rows, runs, counts, n).view(np.uint64))
            bands = np.zeros((n, BANDS), np.uint64)
            for k in range(ROWS):
                bands = mix(bands + marks[:, k::ROWS])
            bands += np.arange(BANDS, dtype=np.uint64)
            bits = np.packbits((marks[:, :BITS] & np.uint64(1)).astype(bool), axis=1).view(np.int64)
            texts = [pack(data[a:b].tobytes()) for a, b in zip(offsets, offsets[1:])]
            lists = lambda a: pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * a.shape[1], pa.int32()), pa.array(a.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("_row"), batch.column("_key"), pa.array(bag.view(np.int64)), pa.array(np.bincount(rows, counts, n).astype(np.int64)),
                 lists(bits), lists(bands), pa.array(texts, pa.binary())],
                ["_row", "_key", "bag", "weight", "bits", "bands", "packed"])

    return docs.mapInArrow(run, "_row long, _key struct<doc_id:long,text:bigint>, bag long, weight long, "
                                "bits array<long>, bands array<long>, packed binary")


def _overlap(pairs: DataFrame, similarity: float) -> DataFrame:
    """(group_a, group_b) of those pairs whose packed texts have at least this weighted Jaccard similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts, place = [], {}
                for column in ("text_a", "text_b"):
                    for text in part.column(column).to_pylist():
                        place.setdefault(text, len(place))
                texts = [unpack(t) for t in place]
                offsets = np.r_[0, np.cumsum([len(t) for t in texts])].astype(np.int64)
                rows, runs, counts = multisets(*word_runs(np.frombuffer(b"".join(texts), np.uint8), offsets))
                ends, total = np.searchsorted(rows, np.arange(len(texts) + 1)), np.bincount(rows, counts, len(texts))
                keep = []
                for x, y in zip(part.column("text_a").to_pylist(), part.column("text_b").to_pylist()):
                    x, y = slice(*ends[place[x]:place[x] + 2]), slice(*ends[place[y]:place[y] + 2])
                    at = np.minimum(np.searchsorted(runs[y], runs[x]), y.stop - y.start - 1)
                    both = np.minimum(counts[x], counts[y][at])[runs[y][at] == runs[x]].sum()
                    keep.append(both >= similarity * (counts[x].sum() + counts[y].sum() - both))
                yield part.select(["group_a", "group_b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.mapInArrow(run, "group_a long, group_b long")


def _own_weight(texts: DataFrame) -> DataFrame:
    """(bag, own): the weight of those runs of each packed text that no other one has; only if there are any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [unpack(t) for t in part.column("packed").to_pylist()]
                offsets = np.r_[0, np.cumsum([len(t) for t in texts])].astype(np.int64)
                rows, runs, counts = multisets(*word_runs(np.frombuffer(b"".join(texts), np.uint8), offsets))
                # One row per run: runs that several texts of this batch share are known not to be anyone's own.
                _, first, place = np.unique(runs, return_index=True, return_inverse=True)
                bags = part.column("bag").to_numpy()[rows]
                high = bags[first]
                np.maximum.at(high, place, bags)
                low = bags[first]
                np.minimum.at(low, place, bags)
                yield pa.RecordBatch.from_arrays([pa.array(runs[first].view(np.int64)), pa.array(low), pa.array(high), pa.array(counts[first])],
                                                 ["run", "low", "high", "n"])

    found = texts.select("bag", "packed").mapInArrow(run, "run long, low long, high long, n long")
    single = found.groupBy("run").agg(F.min("low").alias("bag"), F.max("high").alias("high"), F.max("n").alias("n")).where("bag = high")
    return single.groupBy("bag").agg(F.sum("n").alias("own"))


def _cell_links(cells: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) of groups within each cell, from every group to the smallest one that alike texts lead to."""
    def run(cell: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        texts, group = [unpack(t) for t in cell["packed"].to_pylist()], cell["group"].to_numpy()
        offsets, n = np.r_[0, np.cumsum([len(t) for t in texts])].astype(np.int64), len(texts)
        rows, runs, counts = multisets(*word_runs(np.frombuffer(b"".join(texts), np.uint8), offsets))
        total = np.bincount(rows, counts, n)
        # A run that occurs c times stands for c elements, so common elements are the overlap of two multisets.
        copy = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        _, element, held_by = np.unique(mix(np.repeat(runs, counts) ^ mix(copy.astype(np.uint64))), return_inverse=True, return_counts=True)
        place = np.cumsum(held_by > 1) - 1
        shared = np.flatnonzero(held_by[element] > 1)
        shared = shared[np.argsort(element[shared], kind="stable")]
        rows, columns = np.repeat(rows, counts)[shared], place[element[shared]]
        both, width = np.zeros((n, n)), max(2**22 // n, 1)
        for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
            part = slice(*np.searchsorted(columns, [start, start + width]))
            holds = np.zeros((n, min(width, int(columns[-1]) + 1 - start)), np.float32)
            holds[rows[part], columns[part] - start] = 1
            both += holds @ holds.T
        joined = (both >= similarity * (total[:, None] + total - both)) | (group[:, None] == group)
        into = group
        while True:
            nearer = np.where(joined, into, np.iinfo(np.int64).max).min(axis=1)
            if (nearer == into).all():
                break
            into = nearer
        links = np.unique(np.column_stack([group, into])[group != into], axis=0)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return cells.groupBy("band", "cell").applyInArrow(run, "a long, b long")


def links_in_buckets(members: DataFrame, texts: DataFrame, similarity: float, most: int = 256) -> DataFrame:
    """Links (a, b) of groups that share a bucket and hold texts at least `similarity` alike.

    `members` has band, bag, group and weight, `texts` bag and packed.  The texts of a bucket are dealt over
    blocks of about `most` texts, or fewer long ones, and pairs of blocks are compared as wholes.  Texts of the
    bucket's largest group meet only blocks of other groups.  Buckets with equal members are compared once.
    """
    def blocks(n, weight):
        return F.ceil(F.greatest(n / most, weight / (most * 1024)))

    sizes = members.groupBy("band", "group").agg(F.count("*").alias("n"), F.sum("weight").alias("weight"), F.bit_xor(F.xxhash64("bag")).alias("mark"))
    main = F.max(F.struct("n", "weight", "group"))
    buckets = sizes.groupBy("band").agg(main.alias("main"), F.sum("n").alias("n"), F.sum("weight").alias("weight"), F.bit_xor("mark").alias("mark"))
    buckets = buckets.where("n > main.n").dropDuplicates(["n", "weight", "mark"]).select(
        "band", F.col("main.group").alias("main"), blocks(F.col("n") - F.col("main.n"), F.col("weight") - F.col("main.weight")).alias("others"),
        blocks(F.col("main.n"), F.col("main.weight")).alias("own"))
    deal = lambda n: F.pmod(F.xxhash64("bag"), n)
    block = F.when(F.col("group") == F.col("main"), F.col("others") + deal(F.col("own"))).otherwise(deal(F.col("others")))
    cells = F.transform(F.sequence(F.lit(0).cast("long"), F.col("others") + F.col("own") - 1),
                        lambda k: F.struct(F.least("block", k).alias("low"), F.greatest("block", k).alias("high")))
    dealt = members.join(buckets, "band").withColumn("block", block).select(
        "band", "bag", "group", F.filter(cells, lambda c: (c["low"] < c["high"]) & (c["low"] < F.col("others"))).alias("cells"))
    return _cell_links(dealt.join(texts, "bag").select("band", F.explode("cells").alias("cell"), "group", "packed"), similarity).distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, group) for every end of the links (a, b); group is the smallest node it reaches.

    Each round takes the smallest group among the neighbours and then that group's own group, so
    long chains halve.  Rounds are cut with checkpoints in the shared folder.
    """
    edges = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    groups = edges.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("group")).checkpoint()
    while True:
        near = edges.join(groups, F.col("b") == F.col("node")).groupBy("a").agg(F.min("group").alias("near"))
        nearer = groups.join(near, F.col("node") == F.col("a")).select("node", F.col("group").alias("old"), F.least("group", "near").alias("via"))
        jump = nearer.select(F.col("node").alias("via"), F.col("via").alias("further"))
        after = nearer.join(jump, "via", "left").select("node", "old", F.least("via", "further").alias("group")).checkpoint()
        groups = after.select("node", "group")
        if after.where("group != old").isEmpty():
            return groups


def near_copy_classes(spark: SparkSession, docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """`docs` columns doc_id and a hash of text as struct _key, with class_id, one row per input row.

    Documents are in one class if a chain of texts links them, each at least `similarity` alike
    in their multisets of five-word runs.  Texts without words, null ones included, are alike.
    """
    spark.sparkContext.setCheckpointDir(new_folder(spark, "groups"))
    folder = new_folder(spark, "sketches")
    _sketch(docs.select("text", F.monotonically_increasing_id().alias("_row"), F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text")).alias("_key"))).write.parquet(folder)
    sketches = spark.read.parquet(folder)
    bags = sketches.groupBy("bag").agg(F.min("_row").alias("_row"))
    members = (sketches.join(bags.select("_row"), "_row", "left_semi").where("weight > 0")
               .select("bag", "weight", "bits", F.explode("bands").alias("band")))
    shared = members.groupBy("band").agg(F.min("bag").alias("leader"), F.count("*").alias("n")).where("n > 1")
    folder = new_folder(spark, "buckets")
    members.join(shared.drop("n"), "band").write.parquet(folder)
    buckets = spark.read.parquet(folder)

    # Texts of the documents that share a bucket: all later comparisons read only these.
    folder = new_folder(spark, "texts")
    wanted = buckets.select("bag").distinct().join(bags, "bag")
    sketches.select("_row", "packed").join(wanted, "_row").select("bag", "packed", "_row").write.parquet(folder)
    texts = spark.read.parquet(folder).select("bag", "packed")
    facts = buckets.select("bag", "weight", "bits").dropDuplicates(["bag"])

    def verified(pairs: DataFrame) -> DataFrame:
        """Links (a, b) of groups.  Pairs pass if their weights and bits allow the similarity, then on their texts."""
        differ = sum((F.bit_count(F.col("bits_a")[k].bitwiseXOR(F.col("bits_b")[k])) for k in range(BITS // 64)), F.lit(0))
        # Bits of alike texts differ in (1 - similarity) / 2 of all cases; seven deviations more are allowed.
        chance = (1 - similarity) / 2
        most = BITS * chance + 7 * (BITS * chance * (1 - chance)) ** 0.5
        near = pairs.where((F.least("weight_a", "weight_b") >= similarity * F.greatest("weight_a", "weight_b")) & (differ <= most))
        near = near.select("a", "b", "group_a", "group_b").distinct()
        side = lambda end: texts.select(F.col("bag").alias(end), F.col("packed").alias(f"text_{end}"))
        alike = _overlap(near.join(side("a"), "a").join(side("b"), "b"), similarity)
        return alike.select(F.col("group_a").alias("a"), F.col("group_b").alias("b")).distinct()

    def end(name: str) -> list:
        return [F.col("bag").alias(name), F.col("weight").alias(f"weight_{name}"), F.col("bits").alias(f"bits_{name}")]

    first = buckets.groupBy("bag").agg(F.min("leader").alias("a")).where("a != bag")
    links = verified(first.join(facts, "bag").select("a", *end("b")).join(
        facts.select(*end("a")), "a").select("*", F.col("a").alias("group_a"), F.col("b").alias("group_b")))

    def merged(groups: DataFrame, links: DataFrame) -> DataFrame:
        """(bag, group) after linked groups became one; only the new links are followed."""
        joined = connected_groups(links.checkpoint()).select(F.col("node").alias("group"), F.col("group").alias("into"))
        return groups.join(joined, "group", "left").select("bag", F.coalesce("into", "group").alias("group")).checkpoint()

    def still_open(groups: DataFrame) -> DataFrame:
        """Members of the buckets that hold several groups, with their groups."""
        placed = buckets.join(groups, "bag")
        mixed = placed.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
        return placed.join(mixed.select("band"), "band")

    groups = merged(facts.select("bag", F.col("bag").alias("group")), links)
    members = still_open(groups)
    left = members.where("bag = leader").select("band", F.col("group").alias("group_a"), *end("a"))
    right = members.select("band", F.col("group").alias("group_b"), *end("b"))
    groups = merged(groups, verified(left.join(right, "band").where("group_a != group_b")))

    members = still_open(groups).checkpoint()
    # What a text shares with any other is at most its weight without the runs that are its own.
    own = _own_weight(texts.join(members.select("bag").distinct(), "bag"))
    members = members.join(own, "bag", "left").where(F.coalesce("own", F.lit(0)) <= (1 - similarity) * F.col("weight") + 1e-6)
    groups = merged(groups, links_in_buckets(members.select("band", "bag", "group", "weight"), texts, similarity))
    return sketches.select("_key", "bag").join(groups, "bag", "left").select("_key", F.coalesce("group", "bag").alias("class_id"))


def without_near_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """`docs` with one document of each class: the one with the smallest doc_id, once."""
    kept = near_copy_classes(spark, docs).groupBy("class_id").agg(F.min("_key").alias("_key"))
    keys = lambda doc_id, text: [F.coalesce(doc_id, F.lit(0)).alias("_id"), doc_id.isNull().alias("_null"), text.alias("_hash")]
    names = ["_id", "_null", "_hash"]
    marked = docs.select("*", *keys(F.col("doc_id").cast("long"), F.xxhash64("text")))
    kept = kept.select(*keys(F.col("_key.doc_id"), F.col("_key.text")))
    return marked.join(kept, names, "left_semi").dropDuplicates(names).select(docs.columns)


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_copy_classes(spark, docs).select("_key.doc_id", "class_id")
