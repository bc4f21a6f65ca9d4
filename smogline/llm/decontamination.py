"""Benchmark decontamination: find documents that repeat test items.

Only documents that have one of an item's rarest shingles can hold it, so common shingles open no search.
Their windows, as long as the item they may hold, are fingerprinted with SimHash.
Windows and items that share a block of fingerprint bits are compared: all pairs within
the chosen radius share one. Close pairs are then checked by exact weighted shingle
similarity. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogline.llm.common import broadcast_if_small, stored, table, text_key

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Differing fingerprint bits up to which windows are looked at. Texts at the similarity
#: threshold differ in about 10 of 64 bits, with a standard deviation of 3.
RADIUS = 20


def shingle_hashes(text: Column | str, n: int) -> Column:
    """Hashes of all n-word sequences of a text, in order; none when it has fewer words."""
    words = F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ").cast("string"), " ")
    words = F.filter(words, lambda w: w != "")
    return F.transform(
        F.array(words),
        lambda w: F.when(F.size(w) >= n, F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(w) - n, F.lit(0))),
            lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(n))))))[0]


def with_fingerprint(grouped_by: list[str], shingles: DataFrame) -> DataFrame:
    """SimHash over the ``hash`` rows of each group, as one bigint column ``fp``."""
    bits = [F.sum(F.shiftrightunsigned("hash", b).bitwiseAND(1)).alias(f"b{b}") for b in range(64)]
    counts = shingles.groupBy(*grouped_by).agg(F.count("*").alias("n"), *bits)
    fp = F.lit(0).cast("bigint")
    for b in range(64):
        fp = fp.bitwiseOR(F.shiftleft((2 * F.col(f"b{b}") > F.col("n")).cast("bigint"), b))
    return counts.select(*grouped_by, fp.alias("fp"))


def blocks(fp: Column | str, radius: int) -> Column:
    """(block, value) structs: fingerprints within ``radius`` bits agree on one of radius + 1 blocks."""
    cuts = [64 * i // (radius + 1) for i in range(radius + 2)]
    return F.array(*(F.struct(F.lit(i).alias("block"),
                              F.shiftrightunsigned(fp, a).bitwiseAND((1 << (b - a)) - 1).alias("value"))
                     for i, (a, b) in enumerate(zip(cuts, cuts[1:]))))


def contaminated_texts(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY,
                       shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(text key, item_id, similarity) of every text of ``docs`` that repeats a benchmark item.

    ``similarity`` is the weighted Jaccard similarity of the best window: shared shingles
    over all shingles, repeats counted. Copies of a text are searched once. Windows are
    placed where a shingle of the item occurs, since no other window can be similar. Null
    and empty texts, and items of fewer than ``shingle_words`` words, match nothing.
    """
    items = stored(benchmark.select(F.xxhash64("text").alias("item"), shingle_hashes("text", shingle_words).alias("hs"))
                   .filter("hs is not null").dropDuplicates(["item"])
                   .select("item", F.size("hs").alias("length"), F.posexplode("hs").alias("at", "hash")), "decontamination")
    texts = docs.select(*text_key("text"), shingle_hashes("text", shingle_words).alias("hs"))
    hits = stored(texts.select("_k1", "_k2", F.posexplode("hs").alias("pos", "hash"))
                  .join(broadcast_if_small(stored(items.select("hash").distinct(), "decontamination")), "hash"), "decontamination")
    # a similar window lacks at most this many of an item's shingles, so it has one of the rarest ones beyond them
    may_lack = F.floor((1 - similarity) * F.col("length") + 1e-6)
    rarest_first = Window.partitionBy("item").orderBy(F.coalesce("n", F.lit(0)), "hash", "at")
    rare = (items.join(hits.groupBy("hash").agg(F.count("*").alias("n")), "hash", "left")
            .withColumn("rank", F.row_number().over(rarest_first)).filter(F.col("rank") <= may_lack + 1).select("item", "hash").distinct())
    candidates = stored(hits.join(broadcast_if_small(stored(rare, "decontamination")), "hash").select("_k1", "_k2", "item").distinct(),
                        "decontamination")
    starts = stored(hits.join(broadcast_if_small(items), "hash")
                    .join(broadcast_if_small(candidates), ["_k1", "_k2", "item"], "left_semi")
                    .select("_k1", "_k2", (F.col("pos") - F.col("at")).alias("start"), "length").distinct(), "decontamination")

    found = broadcast_if_small(starts.groupBy("_k1", "_k2").agg(F.collect_set(F.struct("start", "length")).alias("windows")),
                               starts.count())
    windows = stored(
        docs.select(*text_key("text"), "text").join(found, ["_k1", "_k2"]).dropDuplicates(["_k1", "_k2"])
        .select("_k1", "_k2", "windows", shingle_hashes("text", shingle_words).alias("hs"))
        .select("_k1", "_k2", "hs", F.explode("windows").alias("w"))
        .select("_k1", "_k2", "w.start", "w.length",
                F.explode(F.slice("hs", F.greatest(F.col("w.start"), F.lit(0)) + 1,
                                  F.col("w.length") + F.least(F.col("w.start"), F.lit(0)))).alias("hash")),
        "decontamination")

    window = ["_k1", "_k2", "start", "length"]
    near = (with_fingerprint(window, windows).select(*window, "fp", F.explode(blocks("fp", radius)).alias("b"))
            .join(with_fingerprint(["item", "length"], items)
                  .select("item", "length", F.col("fp").alias("item_fp"), F.explode(blocks("fp", radius)).alias("b")),
                  ["length", "b"])
            .filter(F.bit_count(F.col("fp").bitwiseXOR(F.col("item_fp"))) <= radius)
            .select(*window, "item").distinct())

    in_window = windows.groupBy(*window, "hash").agg(F.count("*").alias("n"))
    in_item = items.groupBy("item", "hash").agg(F.count("*").alias("m"))
    total = windows.groupBy(*window).agg(F.count("*").alias("size"))
    shared = (near.join(in_window, window).join(in_item, ["item", "hash"])
              .groupBy(*window, "item").agg(F.sum(F.least("n", "m")).alias("both")))
    scored = (shared.join(total, window)
              .select("_k1", "_k2", "item", (F.col("both") / (F.col("size") + F.col("length") - F.col("both")))
                      .alias("similarity")).filter(F.col("similarity") >= similarity))
    named = benchmark.select("item_id", F.xxhash64("text").alias("item"))
    return (scored.groupBy("_k1", "_k2", "item").agg(F.max("similarity").alias("similarity"))
            .join(named, "item").select("_k1", "_k2", "item_id", "similarity"))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, item_id, similarity) of every document row that repeats a benchmark item."""
    found = stored(contaminated_texts(docs, benchmark, similarity), "decontamination")
    return (docs.select("doc_id", *text_key("text")).join(found, ["_k1", "_k2"])
            .select("doc_id", "item_id", "similarity"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` that repeat no benchmark item, with all their columns."""
    found = stored(contaminated_texts(docs, benchmark, similarity).select("_k1", "_k2").distinct(), "decontamination")
    k1, k2 = text_key("text")
    return docs.join(broadcast_if_small(found), (k1 == found._k1) & (k2 == found._k2), "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold an item of the benchmark, with the item and how similar the passage is."""
    return contaminated_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
