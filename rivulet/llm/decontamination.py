"""Benchmark decontamination: documents that hold a passage of a benchmark, found with SimHash.

Every benchmark item is compared with document windows of its own length in words. A window
and an item get a 64-bit SimHash over their words. The fingerprint is cut into four 16-bit
blocks, and an item is indexed under every block value within four bits of its own, so any
window within ``RADIUS`` bits in total agrees with the index in some block. What the index
finds is verified by the exact weighted similarity of five-word shingles.

A shingle weighs as much as it occurs.

A window that passes this verification shares most shingles with its item, and some of them in
a row, so only windows around shared shingles get a fingerprint, and looking at every few words
of a document finds them all. Equal windows, such as a passage that many
documents quote, are compared once. Everything is built from DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.tables import stored
from rivulet.operators.joins import lookup_join
from rivulet.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Fingerprints this many bits apart are always found: one of four blocks has at most four of 19
# differing bits. Of windows just similar enough, fewer than one in a thousand are further apart.
RADIUS = 19


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: str, step: int = 1) -> Column:
    """Hashes of the runs of ``SHINGLE_WORDS`` words from every ``step``-th word; none for a shorter text."""
    parts = ", ".join(f"{words}[i + {n}]" for n in range(SHINGLE_WORDS))
    return F.expr(
        f"if(size({words}) < {SHINGLE_WORDS}, array(), "
        f"transform(sequence(0, size({words}) - {SHINGLE_WORDS}, {step}), i -> xxhash64({parts})))"
    )


def _stride(shingles: int) -> int:
    """Longest run of shared shingles that a similar enough window has at least.

    At most a fifth of an item's shingles is missing in the window, and the others are left in
    one run more than there are missing ones.
    """
    missing = int(shingles * (1 - SIMILARITY) + 1e-9)
    return -((missing - shingles) // (missing + 1))


def _fingerprint(words: str) -> Column:
    """SimHash of a word list: each bit is the majority of that bit over the words' hashes."""
    return F.expr(
        f"aggregate(sequence(0, 63), struct(transform({words}, w -> xxhash64(w)) as codes, 0L as bits), "
        "(state, b) -> struct(state.codes as codes, state.bits | if("
        "2 * aggregate(state.codes, 0, (n, code) -> n + cast(shiftrightunsigned(code, b) & 1L as int)) > size(state.codes), "
        "shiftleft(1L, b), 0L) as bits), state -> state.bits)"
    )


def _numbered(codes: str) -> Column:
    """Each shingle with the number of its earlier occurrences, so that a repeated one weighs more."""
    return F.expr(f"transform({codes}, (c, i) -> struct(c as code, size(filter(slice({codes}, 1, i), d -> d = c)) as before))")


def _blocks(fingerprint: str, near: bool) -> Column:
    """(block number, value) pairs of a fingerprint; with ``near`` all values within four bits."""
    values = (
        f"transform(filter(sequence(0L, 65535L), m -> bit_count(m) <= 4), m -> m ^ (shiftrightunsigned({fingerprint}, 16 * b) & 65535L))"
        if near
        else f"array(shiftrightunsigned({fingerprint}, 16 * b) & 65535L)"
    )
    return F.expr(f"flatten(transform(sequence(0, 3), b -> transform({values}, v -> struct(b as block, v as value))))")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(text_code, item_id, first_word, similarity): the best window of every text for each item.

    ``text_code`` is ``xxhash64(text)``; repeated texts have one row. Similarity is the number of
    common five-word shingles over that of all, repeats counted, and at least ``SIMILARITY``. Case and
    punctuation do not count. Items and texts of fewer than five words, and null ones, match
    nothing; items repeated under one id count once.
    """
    items = benchmark.select("item_id", _words("text").alias("item_words")).where(F.size("item_words") >= SHINGLE_WORDS)
    items = stored(items.distinct(), "benchmark-items").withColumn("n", F.size("item_words"))
    known = items.select("n", F.posexplode(_shingles("item_words")).alias("offset", "shingle")).distinct()
    lengths = [row["n"] for row in items.select("n").distinct().collect()]
    step = min((_stride(n - SHINGLE_WORDS + 1) for n in lengths), default=1)
    texts = docs.select(F.xxhash64("text").alias("text_code"), "text")
    places = texts.select("text_code", _words("text").alias("words")).select(
        "text_code", F.size("words").alias("size"), F.posexplode(_shingles("words", step)).alias("place", "shingle")
    )
    places = places.withColumn("place", F.col("place") * step)
    start = F.greatest(F.lit(0), F.least(F.col("place") - F.col("offset"), F.col("size") - F.col("n")))
    hits = stored(
        lookup_join(places, known, "shingle", "inner").select("text_code", "n", start.alias("first_word")).distinct(),
        "window-places",
    )
    by_text = stored(
        hits.groupBy("text_code", F.floor(F.col("first_word") / 4096)).agg(F.collect_list(F.struct("n", "first_word")).alias("windows")),
        "text-windows",
    )
    windows = stored(
        lookup_join(texts, by_text, "text_code", "inner")
        .select("text_code", _words("text").alias("words"), F.explode("windows").alias("w"))
        .select("text_code", "w.*", F.expr("slice(words, w.first_word + 1, w.n)").alias("window"))
        .withColumn("content", F.xxhash64("n", "window"))
        .dropDuplicates(["text_code", "n", "first_word"]),
        "windows",
    )
    contents = stored(
        windows.groupBy("content").agg(F.first("n").alias("n"), F.first("window").alias("window"))
        .withColumn("print", _fingerprint("window")),
        "window-prints",
    )
    index = items.withColumn("item_print", _fingerprint("item_words"))
    index = index.select("item_id", "n", "item_print", F.inline(_blocks("item_print", near=True)))
    near = (
        contents.select("content", "n", "print", F.inline(_blocks("print", near=False)))
        .join(index.hint("merge"), ["n", "block", "value"])  # thousands of rows an item, too many to broadcast
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .select("content", "item_id")
        .distinct()
    )
    left = contents.select("content", _shingles("window").alias("codes")).select("content", _numbered("codes").alias("left"))
    right = items.select("item_id", _shingles("item_words").alias("codes")).select("item_id", _numbered("codes").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    verified = (
        near.join(left, "content")
        .join(right, "item_id")
        .select("content", "item_id", (common / (F.size("left") + F.size("right") - common)).alias("similarity"))
        .where(F.col("similarity") >= SIMILARITY)
    )
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("back"))).alias("best")
    return (
        windows.select("content", "text_code", "first_word")
        .join(stored(verified, "verified-windows"), "content")
        .groupBy("text_code", "item_id")
        .agg(best)
        .select("text_code", "item_id", (-F.col("best.back")).alias("first_word"), "best.similarity")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no passage of ``benchmark``, with all their columns."""
    found = stored(benchmark_matches(docs, benchmark).select(F.col("text_code").alias("_text_code")).distinct(), "contaminated")
    return lookup_join(docs.withColumn("_text_code", F.xxhash64("text")), found, "_text_code", "left_anti").drop("_text_code")


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, first_word and similarity.

    One row per document and item, for the most similar window (the first of equals).
    """
    docs = read_table(spark, base_dir, "documents")
    found = stored(benchmark_matches(docs, read_table(spark, base_dir, "benchmark")), "benchmark-matches")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_code"))
    return lookup_join(rows, found, "text_code", "inner").select("doc_id", "item_id", "first_word", "similarity")
