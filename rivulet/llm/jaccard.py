"""Near-duplicate documents: an exact Jaccard join of word-shingle sets.

Two sets that are similar enough differ in few elements, so when all possible elements are
dealt into more segments than that, some segment holds the same elements in both sets. Each
set therefore publishes one signature per segment, and only sets with a common signature are
compared. How many segments a set needs follows from its size:

* sizes fall into bands such that partners are in the same or the next band; a set publishes
  signatures for its own band and for the next one;
* segments that are empty in a set say nothing and are not published. A band gets as many
  spare segments as its sets are likely to leave empty; a set with still more empty ones also
  publishes every segment with one element left out, which finds partners that differ in one
  element there;
* bands of small sets use fewer segments, all of them with those one-deletion neighbourhoods.
  The cheaper of the two allocations (in signatures published) is taken for each band.

Rows with equal sets form one class before the join. Within a signature's group, sets are
compared with one member of the group first; what that links needs no further comparison,
and only pairs still in different components are compared one by one. Before two sets are
brought together, bitmaps of the parity of their elements rule out most pairs: each place where
they differ stands for an element that the sets do not share. All comparisons are exact on the
sets of 64-bit shingle hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.components import component_labels
from rivulet.llm.tables import stored
from rivulet.llm.textcodes import distinct_by_text, lists, mix, shingles, words
from rivulet.operators.joins import lookup_join
from rivulet.sources.tables import read_table

# Largest set size for which bands are laid out; a text of that many words has terabytes.
_LARGEST_SET = 10**12
# Orders of sets by which the first member of a signature's group is chosen.
_PIVOT_ORDERS = 4
# 64-bit words of the smallest parity bitmap; those of larger sets have two to four bits an element.
_PARITY_WORDS = 8


class Bands:
    """Size bands for a similarity of ``percent`` / 100, and the segments of each.

    ``first`` is the smallest size of each band, ``segments`` the number of segments (0 where
    only equal sets can be similar enough), ``spare`` how many of them may be empty without
    loss, and ``deletions`` whether sets of the band always publish one-deletion signatures.
    """

    def __init__(self, percent: int):
        if not 0 < percent <= 100:
            raise ValueError("percent must lie in 1..100")
        first, segments, spare, deletions = [1], [], [], []
        while first[-1] <= _LARGEST_SET:
            largest = first[-1] * 100 // percent
            smallest = first[-2] if len(first) > 1 else 1
            differences = 2 * largest * (100 - percent) // (100 + percent)
            layout = self._cheapest(differences, smallest)
            for column, value in zip((segments, spare, deletions), layout, strict=True):
                column.append(value)
            first.append(largest + 1)
        self.first = np.array(first[:-1])
        self.segments = np.array([*segments, 0])
        self.spare = np.array([*spare, 0])
        self.deletions = np.array([*deletions, False])

    @staticmethod
    def _cheapest(differences: int, size: int) -> tuple[int, int, bool]:
        if not differences:
            return 0, 0, False
        halves = differences // 2 + 1
        best = (halves + size, (halves, 0, True))
        for deviations in range(4) if differences >= 4 else ():
            count = differences + 1
            for _ in range(20):
                empty = count * math.exp(-size / count)
                spare = round(empty + deviations * math.sqrt(empty))
                count = differences + 1 + spare
            beyond = math.erfc(deviations / math.sqrt(2)) / 2
            best = min(best, (count + beyond * size, (count, spare, False)))
        return best[1]


def _signatures(text: np.ndarray, code: np.ndarray, texts: int, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """(text, signature) of all sets; ``text`` and ``code`` hold distinct elements by text."""
    size = np.bincount(text, minlength=texts)
    own = np.searchsorted(bands.first, size, side="right") - 1
    owners, found = [], []
    for band in (own, own + 1):
        count = np.where(size > 0, bands.segments[band], 0)
        used = count[text] > 0
        of, element = text[used], mix(code[used] + np.uint64(0x632BE59BD9B4E019))
        if not len(of):
            continue
        segment = ((element >> np.uint64(11)) % count[of].astype(np.uint64)).astype(np.int64)
        order = np.lexsort((segment, of))
        of, segment, element = of[order], segment[order], element[order]
        new = np.ones(len(of), dtype=bool)
        new[1:] = (of[1:] != of[:-1]) | (segment[1:] != segment[:-1])
        begin = np.flatnonzero(new)
        total = np.add.reduceat(element, begin)
        place = mix(band[of[begin]].astype(np.uint64) << np.uint64(40) | segment[begin].astype(np.uint64))
        owners.append(of[begin])
        found.append(mix(total + place))
        filled = np.bincount(of[begin], minlength=texts)
        always = bands.deletions[band]
        missing = count - filled
        neighbours = (always | (missing > bands.spare[band]))[of]
        group = np.cumsum(new) - 1
        alone = np.diff(np.append(begin, len(of)))[group] == 1
        picked = neighbours & (always[of] | ~alone)
        owners.append(of[picked])
        found.append(mix(total[group[picked]] - element[picked] + place[group[picked]]))
        for short in np.flatnonzero(always & (missing > 0)):
            empty = np.setdiff1d(np.arange(count[short]), segment[of == short])
            owners.append(np.full(len(empty), short))
            found.append(mix(mix(np.uint64(band[short]) << np.uint64(40) | empty.astype(np.uint64))))
    if not owners:
        return np.array([], dtype=np.int64), np.array([], dtype=np.uint64)
    return distinct_by_text(np.concatenate(owners), np.concatenate(found))


def _set_ids(text: np.ndarray, code: np.ndarray, texts: int) -> np.ndarray:
    """One 64-bit id per set, equal for equal sets; 0 for the empty set."""
    total = np.zeros(texts, dtype=np.uint64)
    if len(text):
        begin = np.flatnonzero(np.diff(text, prepend=-1))
        total[text[begin]] = mix(np.add.reduceat(mix(code), begin))
    return total.view(np.int64)


def _bitmaps(text: np.ndarray, code: np.ndarray, texts: int) -> pa.Array:
    """For each set, which of its cells hold an odd number of its elements, as a list of 64-bit words.

    The number of words is a power of two that grows with the set. Elements are dealt into cells
    such that a bitmap's halves, combined by exclusive or, are the bitmap of half the length.
    """
    size = np.bincount(text, minlength=texts)
    length = np.maximum(_PARITY_WORDS, 2 ** np.ceil(np.log2(np.maximum(size, 1) / 32)).astype(np.int64).clip(0))
    begin = np.cumsum(length) - length
    cell = (code >> np.uint64(7)).astype(np.int64) & (64 * length[text] - 1)
    odd = np.bincount(64 * begin[text] + cell, minlength=64 * int(length.sum())) & 1
    bits = np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)
    return lists(bits, np.repeat(np.arange(texts), length), texts)


def _sets(docs: DataFrame, key: Column, text: str, size: int, bands: Bands | None, wanted: str) -> DataFrame:
    """One row per document: key, set_id, n_shingles, and ``wanted`` as a list of longs.

    ``wanted`` is ``signatures``, ``shingles`` (then with their ``bitmap``) or, for neither, ``nothing``. A set's signatures are
    listed once a task, however many copies the task reads.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = set()
        for part in parts:
            for chunk in words(part.column(1)):
                owner, code = distinct_by_text(*shingles(chunk, size))
                ids = _set_ids(owner, code, chunk.texts)
                counts = np.bincount(owner, minlength=chunk.texts)
                if wanted == "signatures":
                    new = np.zeros(chunk.texts, dtype=bool)
                    for number, set_id in enumerate(ids.tolist()):
                        if set_id not in listed:
                            listed.add(set_id)
                            new[number] = True
                    owner, code = owner[new[owner]], code[new[owner]]
                    owner, code = _signatures(owner, code, chunk.texts, bands)
                elif wanted == "nothing":
                    owner, code = owner[:0], code[:0]
                columns = [part.column(0).slice(chunk.first, chunk.texts), pa.array(ids), pa.array(counts), lists(code, owner, chunk.texts)]
                names = ["key", "set_id", "n_shingles", wanted]
                if wanted == "shingles":
                    columns.append(_bitmaps(owner, code, chunk.texts))
                    names.append("bitmap")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    rows = docs.select(key.alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    bitmap = ", bitmap array<long>" if wanted == "shingles" else ""
    return rows.mapInArrow(batches, f"key {kind}, set_id long, n_shingles long, {wanted} array<long>{bitmap}")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose sets are similar enough.

    Sizes and bitmaps decide first, so that few sets travel that are not similar.
    """

    def beside(found: DataFrame, name: str, *columns: str) -> DataFrame:
        return found.join(sets.select(F.col("set_id").alias(name), *(F.col(x).alias(f"{x}_{name}") for x in columns)), name)

    total = F.col("n_shingles_a") + F.col("n_shingles_b")
    near = F.least("n_shingles_a", "n_shingles_b") * 100 >= F.greatest("n_shingles_a", "n_shingles_b") * percent
    likely = (
        beside(beside(pairs, "a", "n_shingles", "bitmap"), "b", "n_shingles", "bitmap")
        .where(near)
        .where(_bitmap_differences("bitmap_a", "bitmap_b") * (100 + percent) <= total * (100 - percent))
        .select("a", "b")
    )
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    compared = beside(beside(stored(likely, "likely-pairs"), "a", "n_shingles", "shingles"), "b", "n_shingles", "shingles")
    return compared.where(common * 100 >= (total - common) * percent).select("a", "b")


def _bitmap_differences(one: str, other: str) -> Column:
    """A lower bound of the elements two sets do not share; 0 where one bitmap is over twice as long."""

    def both(left: Column, right: Column) -> Column:
        return F.zip_with(left, right, lambda x, y: x.bitwiseXOR(y))

    def fitted(bits: str, to: str) -> Column:
        half = (F.size(bits) / 2).cast("int")
        return F.when(F.size(bits) > F.size(to), both(F.slice(bits, 1, half), F.slice(bits, half + 1, half))).otherwise(F.col(bits))

    different = F.aggregate(both(fitted(one, other), fitted(other, one)), F.lit(0), lambda count, word: count + F.bit_count(word))
    return F.coalesce(different, F.lit(0))


def near_duplicate_components(
    docs: DataFrame,
    *,
    key: Column | str = "doc_id",
    text: str = "text",
    size: int = 3,
    percent: int = 90,
) -> DataFrame:
    """One row per row of ``docs``: key, n_shingles and component.

    A document's set is its distinct runs of ``size`` words (of fewer words: the whole sequence
    as one). Two documents are linked when their intersection is at least ``percent`` / 100 of
    their union; ``component`` is the smallest key that links lead to, the document's own
    included. Documents without words (or with a null text) have an empty set, link with
    nothing and are their own component. Repeated rows and equal texts are one component.
    Null keys stay null and give no component its name, unless all its keys are null.
    """
    key = F.col(key) if isinstance(key, str) else key
    bands = Bands(percent)
    rows = stored(_sets(docs, key, text, size, None, "nothing").drop("nothing"), "shingle-sets")
    published = _sets(docs, F.xxhash64(text), text, size, bands, "signatures").select(
        "key", "set_id", F.explode("signatures").alias("signature")
    )
    # Signatures are shuffled once; those of a single set fall away where they arrive.
    alike = Window.partitionBy("signature")
    members = stored(
        published.repartition("signature")
        .select("*", F.min("set_id").over(alike).alias("low"), F.max("set_id").over(alike).alias("high"))
        .where("low <> high")
        .groupBy("signature", "set_id")
        .agg(F.min("key").alias("key")),
        "signature-members",
    )
    chosen = members.groupBy("set_id").agg(F.min("key").alias("key")).select("key").distinct()
    texts = docs.select(F.xxhash64(text).alias("key"), F.col(text).alias("text"))
    sets = stored(
        _sets(lookup_join(texts, stored(chosen, "compared-texts"), "key", "left_semi"), F.col("key"), "text", size, None, "shingles")
        .groupBy("set_id")
        .agg(*(F.first(name).alias(name) for name in ("n_shingles", "shingles", "bitmap"))),
        "compared-sets",
    )
    labels = _linked(members.drop("key"), sets, percent)
    return _named(rows, labels)


def _linked(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, label) of every set that is linked with a different set."""
    # A few orders, so that one unlucky first set does not leave a group apart, and not one per
    # signature, which would link each set with as many others as it has signatures.
    order = F.pmod(F.col("signature"), F.lit(_PIVOT_ORDERS))
    rank = F.struct(F.xxhash64("set_id", order).alias("rank"), "set_id")
    pivots = members.groupBy("signature").agg(F.min(rank)["set_id"].alias("pivot"))
    with_pivot = members.join(stored(pivots, "pivots"), "signature")
    links = _compared(with_pivot.select(F.col("pivot").alias("x"), F.col("set_id").alias("y")), sets, percent)
    labels = component_labels(links)

    placed = members.join(labels, F.col("set_id") == F.col("node"), "left").select(
        "signature", "set_id", F.coalesce("label", "set_id").alias("label")
    )
    split = placed.groupBy("signature").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    placed = stored(
        placed.join(split.where("low <> high").select("signature"), "signature").join(
            sets.select("set_id", F.col("n_shingles").alias("size"), _parities().alias("parity")), "set_id"
        ),
        "open-members",
    )
    one, other = placed.alias("one"), placed.alias("other")
    across = one.join(
        other,
        (F.col("one.signature") == F.col("other.signature"))
        & (F.col("one.label") < F.col("other.label"))
        & (_least_differences("one", "other") * (100 + percent) <= (F.col("one.size") + F.col("other.size")) * (100 - percent)),
    ).select(F.col("one.set_id").alias("x"), F.col("other.set_id").alias("y"))
    more = _compared(across, sets, percent)
    return labels if more.isEmpty() else component_labels(links.unionByName(more))


def _parities() -> Column:
    """A set's bitmap, folded to ``_PARITY_WORDS`` words."""

    def word(number: int) -> Column:
        folded = F.filter("bitmap", lambda _, place: place % _PARITY_WORDS == number)
        return F.aggregate(folded, F.lit(0).cast("long"), lambda bits, x: bits.bitwiseXOR(x)).alias(f"w{number}")

    return F.struct(*(word(number) for number in range(_PARITY_WORDS)))


def _least_differences(one: str, other: str) -> Column:
    """A lower bound of the elements two sets do not share: cells whose parities differ."""
    return sum(
        F.bit_count(F.col(f"{one}.parity.w{n}").bitwiseXOR(F.col(f"{other}.parity.w{n}"))) for n in range(_PARITY_WORDS)
    )


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The links among ``pairs`` (x, y), each pair compared once."""
    pairs = pairs.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    return stored(_similar(stored(pairs, "candidates"), sets, percent), "similar-pairs")


def _named(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """``rows`` with the smallest key of each row's component."""
    by_set = rows.where("n_shingles > 0").groupBy("set_id").agg(F.min("key").alias("lowest"))
    classes = stored(
        by_set.join(labels, F.col("set_id") == F.col("node"), "left").select(
            "set_id", "lowest", F.coalesce("label", "set_id").alias("label")
        ),
        "set-classes",
    )
    names = classes.groupBy("label").agg(F.min("lowest").alias("component"))
    named = stored(classes.join(names, "label").select("set_id", "component"), "named-sets")
    return rows.join(named, "set_id", "left").select(
        "key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("key")).alias("component")
    )


def drop_near_duplicates(docs: DataFrame, *, size: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each component of near duplicates, with all its columns.

    The row with the smallest doc_id stays (of several such rows, the one whose text has the
    smallest hash; rows without a doc_id only if there is no other). Documents without words
    have no near duplicates, so all of them stay, but rows that agree in doc_id and text are
    one document and stay once.
    """
    code = F.xxhash64("text")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), code.alias("code"))
    found = near_duplicate_components(docs, key=row, size=size, percent=percent)
    counted = stored(found.groupBy("key", "component").agg(F.count(F.lit(1)).alias("rows")), "documents-by-component")
    dropped = counted.where(~F.col("key").eqNullSafe(F.col("component")))
    repeated = counted.where(F.col("key").eqNullSafe(F.col("component")) & (F.col("rows") > 1))
    marks = {"_code": code, "_id": F.coalesce("doc_id", F.lit(0)), "_unnamed": F.col("doc_id").isNull()}
    on = list(marks)

    def keys(rows: DataFrame) -> DataFrame:
        named = rows.select(F.col("key.code").alias("_code"), F.coalesce("key.id", F.lit(0)).alias("_id"), F.col("key.unnamed").alias("_unnamed"))
        return named.distinct()

    rest = lookup_join(docs.withColumns(marks), keys(dropped), on, "left_anti")
    repeated = keys(repeated)
    if repeated.isEmpty():
        return rest.drop(*on)
    once = lookup_join(rest, repeated, on, "left_semi").dropDuplicates(on)
    return lookup_join(rest, repeated, on, "left_anti").unionByName(once).drop(*on)


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate component of every document: three-word shingles, similarity 0.9 or more.

    Returns doc_id, n_shingles and component_id, the smallest doc_id of the component.
    """
    found = near_duplicate_components(read_table(spark, base_dir, "documents"))
    return found.select(F.col("key").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))
