"""Language-model scores of texts: a word bigram model with Katz backoff.

Counts of up to ``RELIABLE`` are discounted by Good-Turing estimates, and the probability they
give up goes to words not seen after the same word, in proportion to their unigram probability.
Backoff weights come from the exact sums over the words seen after each word, so the
probabilities of what may follow a word sum to one, unknown words included.

The model is a table partitioned by the hash of its n-grams, and nothing as large as the
vocabulary is held in one place. Texts are handled in groups of about ``GROUP_TOKENS`` tokens.
A group sends each distinct n-gram with its count to the n-gram's partition and gets the
corpus-wide count back (``_counted``); a frequent word costs one entry per group. Backoff weights
are summed over the corpus in the same way (``_weighed``). Each token is then evaluated by the
recursion: the bigram's own probability if it was seen, else the backoff weight times the
unigram's. The part that depends on the token's count is added up per text as soon as the counts
are back, so only the words' weights travel a second time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.tables import stored
from rivulet.llm.textcodes import mix, words
from rivulet.sources.tables import read_table

GROUP_TOKENS = 1_500_000
# Largest count that is discounted.
RELIABLE = 5
_PARTITION_ITEMS = 1_000_000

# Counts from here on do not fit the bits that a count has in ``_packed``.
_LARGE = 127

_START, _END = np.uint64(0x5354415254), np.uint64(0x454E44)


def _grouped(docs: DataFrame, training: Column) -> DataFrame:
    """Texts as lists of token numbers, many texts a row, with the hashes of each row's words."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def groups(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[pa.RecordBatch, np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            ids = pa.concat_arrays([part.column(0) for part, _, _ in waiting])
            train = pa.concat_arrays([part.column(1) for part, _, _ in waiting])
            counts = np.concatenate([x for _, _, x in waiting])
            vocabulary, tokens = np.unique(np.concatenate([x for _, x, _ in waiting]), return_inverse=True)
            waiting.clear()
            whole = [[0, len(ids)], [0, len(vocabulary)], [0, len(tokens)]]
            columns = [
                pa.array([int(np.random.default_rng().integers(2**62))]),
                pa.ListArray.from_arrays(whole[0], ids),
                pa.ListArray.from_arrays(whole[0], train),
                pa.ListArray.from_arrays(whole[0], pa.array(counts.astype(np.int32))),
                pa.ListArray.from_arrays(whole[1], pa.array(vocabulary.view(np.int64))),
                pa.ListArray.from_arrays(whole[2], pa.array(tokens.astype(np.int32))),
            ]
            return pa.RecordBatch.from_arrays(columns, names=["group", "ids", "training", "lengths", "words", "tokens"])

        size = 0
        for part in parts:
            for chunk in words(part.column(2)):
                code = np.insert(chunk.code, np.cumsum(chunk.counts), _END)
                waiting.append((part.slice(chunk.first, chunk.texts).select([0, 1]), code, chunk.counts + 1))
                size += len(code)
                if size >= GROUP_TOKENS:
                    yield flush()
                    size = 0
        if waiting:
            yield flush()

    rows = docs.select("doc_id", F.coalesce(training, F.lit(False)).alias("training"), "text")
    return rows.mapInArrow(
        groups, f"group long, ids array<{kind}>, training array<boolean>, lengths array<int>, words array<long>, tokens array<int>"
    )


class _Group:
    """One group's distinct words, and the numbers of each token and of the word before it among them."""

    def __init__(self, row: pa.Table):
        def column(name: str) -> np.ndarray:
            return row.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)

        self.id = row.column("group")[0].as_py()
        self.ids = row.column("ids").combine_chunks().flatten()
        self.training, self.lengths = column("training").astype(bool), column("lengths").astype(np.int64)
        self.words, self.tokens = column("words").view(np.uint64), column("tokens").astype(np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.before = np.roll(self.tokens, 1)
        self.before[self.begins] = len(self.words)
        self.contexts = np.append(self.words, _START)

    def by_text(self, values: np.ndarray) -> np.ndarray:
        """Sums over each text of a value per token."""
        return np.add.reduceat(values, self.begins)


class _Bigrams(_Group):
    """A group with its distinct bigrams, and each token's number among them."""

    def __init__(self, row: pa.Table):
        super().__init__(row)
        pairs, self.pair = np.unique(self.before * (len(self.words) + 1) + self.tokens, return_inverse=True)
        self.first, self.second = pairs // (len(self.words) + 1), pairs % (len(self.words) + 1)

    def items(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of all words, then of all bigrams, their orders (0 and 1), and their training counts."""
        learnt = np.repeat(self.training, self.lengths).astype(float)
        hashes = mix(mix(self.contexts[self.first]) * np.uint64(31) + self.words[self.second])
        counts = np.bincount(self.tokens, learnt, len(self.words)), np.bincount(self.pair, learnt, len(hashes))
        order = np.repeat([0, 1], [len(self.words), len(hashes)])
        return np.concatenate((self.words, hashes)), order, np.concatenate(counts)


def _partition(items: np.ndarray, order: np.ndarray, partitions: int) -> np.ndarray:
    """Words lie in the partitions below ``partitions``, bigrams in as many above."""
    return (mix(items + np.uint64(5)) % np.uint64(partitions)).astype(np.int64) + order * partitions


def _placed(items: np.ndarray, order: np.ndarray, partitions: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of ``items`` by partition, the partitions that have any, and where each begins and ends."""
    part = _partition(items, order, partitions)
    place = np.argsort(part, kind="stable")
    used, begin = np.unique(part[place], return_index=True)
    return place, used, np.append(begin, len(place)).astype(np.int32)


def _packed(counts: np.ndarray, flags: np.ndarray, cuts: np.ndarray) -> dict[str, pa.Array]:
    """Counts in a byte each, with a flag in its highest bit, and apart from them the large ones.

    Most n-grams are rare, so this is an eighth of what they take as numbers.
    """
    codes = np.minimum(counts, _LARGE).astype(np.uint8) | (flags.astype(np.uint8) << 7)
    large = counts >= _LARGE
    before = np.concatenate(([0], np.cumsum(large)))[cuts].astype(np.int32)
    buffers = [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(codes)]
    return {
        "codes": pa.Array.from_buffers(pa.binary(), len(cuts) - 1, buffers),
        "large": pa.ListArray.from_arrays(pa.array(before), pa.array(counts[large].astype(np.int64))),
    }


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The counts and flags of all rows of a table, one after the other."""
    column = table.column("codes").combine_chunks().cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    codes = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]]
    counts = (codes & _LARGE).astype(float)
    counts[counts == _LARGE] = table.column("large").combine_chunks().flatten().to_numpy()
    return counts, codes > _LARGE


_COUNTS = "group long, partition int, items array<long>, codes binary, large array<long>"
_COUNTED = "group long, partition int, codes binary, large array<long>, tally array<double>"


def _count_request(group: _Bigrams, partitions: int) -> pa.Table:
    """One row per partition with the group's n-grams there and their training counts."""
    items, order, counts = group.items()
    place, used, cuts = _placed(items, order, partitions)
    return pa.table(
        {
            "group": pa.array(np.full(len(used), group.id, dtype=np.int64)),
            "partition": pa.array(used.astype(np.int32)),
            "items": pa.ListArray.from_arrays(pa.array(cuts), pa.array(items[place].view(np.int64))),
            **_packed(counts[place], np.zeros(len(place), dtype=bool), cuts),
        }
    )


def _item_numbers(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each distinct item of a partition is first, each item's number, and where each row's items begin."""
    lists = table.column("items").combine_chunks()
    _, first, number = np.unique(lists.flatten().to_numpy(), return_index=True, return_inverse=True)
    return first, number, np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy()))).astype(np.int32)


def _counted(requests: DataFrame) -> DataFrame:
    """For every request the counts of its n-grams over all groups, flagged where it is the one to report an n-gram.

    ``tally`` says, once per partition, how many n-grams have each count from 0 to ``RELIABLE`` + 2
    (or more), and the total of all counts.
    """

    def add(table: pa.Table) -> pa.Table:
        first, number, cuts = _item_numbers(table)
        mine = np.bincount(number, _unpacked(table)[0], len(first))
        owned = np.zeros(len(number), dtype=bool)
        owned[first] = True
        having = np.bincount(np.minimum(mine, RELIABLE + 2).astype(int), minlength=RELIABLE + 3)
        return pa.table(
            {
                "group": table.column("group"),
                "partition": table.column("partition"),
                **_packed(mine[number], owned, cuts),
                "tally": pa.array([[*having.astype(float), mine.sum()], *[None] * (len(table) - 1)], pa.list_(pa.float64())),
            }
        )

    return requests.groupBy("partition").applyInArrow(add, _COUNTED)


_WEIGHTS = "group long, partition int, weights array<double>"


def _weighed(requests: DataFrame) -> DataFrame:
    """For every requested word the log10 factors of a seen and of an unseen word after it (see ``_backoff``)."""

    def add(table: pa.Table) -> pa.Table:
        first, number, cuts = _item_numbers(table)
        amounts = table.column("amounts").combine_chunks().flatten().to_numpy().reshape(-1, 3)
        weights = _backoff(*(np.bincount(number, amounts[:, i], len(first)) for i in range(3)))
        return pa.table(
            {
                "group": table.column("group"),
                "partition": table.column("partition"),
                "weights": pa.ListArray.from_arrays(pa.array(cuts * 2), pa.array(weights[number].reshape(-1))),
            }
        )

    return requests.groupBy("partition").applyInArrow(add, _WEIGHTS)


class Totals(NamedTuple):
    """Training tokens, distinct training tokens, and the discount factor of every small count."""

    tokens: float
    vocabulary: float
    discounts: np.ndarray

    def unigram(self, count: np.ndarray) -> np.ndarray:
        """Add-one probability; one more place is kept for all unknown words together."""
        return (count + 1) / (self.tokens + self.vocabulary + 1)

    def discounted(self, count: np.ndarray) -> np.ndarray:
        return count * self.discounts[np.minimum(count, RELIABLE + 1).astype(int)]


def good_turing(having: np.ndarray) -> np.ndarray:
    """Discount factors of the counts 0 to ``RELIABLE`` + 1, where ``having[r]`` n-grams occur r times.

    Where the numbers do not allow the estimate (too few n-grams, or not falling with r), half an
    occurrence is taken off instead.
    """
    factors = np.ones(RELIABLE + 2)
    beyond = (RELIABLE + 1) * having[RELIABLE + 1] / having[1] if having[1] else 1.0
    for count in range(1, RELIABLE + 1):
        estimate = 0.0
        if having[count] and beyond < 1:
            estimate = ((count + 1) * having[count + 1] / (count * having[count]) - beyond) / (1 - beyond)
        factors[count] = estimate if 0 < estimate < 1 else 1 - 0.5 / count
    return factors


def _by_group(groups: DataFrame, replies: DataFrame, use: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    return groups.groupBy("group").cogroup(replies.groupBy("group")).applyInArrow(use, schema)


# Rows with a partition ask for the weights of the words there. One row a group, with partition -1,
# holds what the counts say of its texts, and a bit per token: whether its bigram was seen.
_FINDINGS = "known array<long>, base array<double>, score array<double>, seen binary"
_WEIGHING = f"group long, partition int, items array<long>, amounts array<double>, {_FINDINGS}"


def katz_scores(docs: DataFrame, training: Column) -> DataFrame:
    """One row per row of ``docs`` with its log10 probabilities under models of the training rows.

    ``training`` is a condition on ``docs``; null counts as false. Tokens are the lower-cased words
    and one end of text. Returns doc_id, training, n_tokens, n_known (tokens that occur in
    training), train_tokens, base_score (add-one unigrams) and score (Katz bigrams). A null or
    empty text has the end as its only token. Without training rows both scores are those of
    unknown words only.
    """
    # A group is long, and readers hold a whole row group at once.
    groups = stored(_grouped(docs, training), "token-groups", rows_at_once=1)
    size = groups.agg(F.sum(F.size("tokens"))).first()[0] or 0
    partitions = max(8, -(-size // _PARTITION_ITEMS))

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for row in range(len(part)):
                group = _Bigrams(pa.Table.from_batches([part.slice(row, 1)]))
                yield from _count_request(group, partitions).combine_chunks().to_batches()

    counted = stored(_counted(groups.mapInArrow(count, _COUNTS)), "ngram-counts")
    totals = _totals(counted, partitions)

    def weigh(row: pa.Table, replies: pa.Table) -> pa.Table:
        group = _Bigrams(row)
        items, order, _ = group.items()
        place = _placed(items, order, partitions)[0]
        counts, owned = np.empty(len(items)), np.empty(len(items), dtype=bool)
        counts[place], owned[place] = _unpacked(replies.sort_by("partition"))
        known, pairs = counts[: len(group.words)], counts[len(group.words) :]
        mine = owned[len(group.words) :] & (pairs > 0)
        discounted, single = totals.discounted(pairs), totals.unigram(known)
        shares = discounted, single[group.second], pairs
        values = np.stack([np.bincount(group.first, np.where(mine, x, 0), len(group.contexts)) for x in shares], axis=1)
        place, used, cuts = _placed(group.contexts, np.zeros(len(group.contexts), dtype=np.int64), partitions)
        own = np.log10(np.where(pairs > 0, discounted, single[group.second]))
        asked = pa.table(
            {
                "group": pa.array(np.full(len(used), group.id, dtype=np.int64)),
                "partition": pa.array(used.astype(np.int32)),
                "items": pa.ListArray.from_arrays(pa.array(cuts), pa.array(group.contexts[place].view(np.int64))),
                "amounts": pa.ListArray.from_arrays(pa.array(cuts * 3), pa.array(values[place].reshape(-1))),
            }
        )
        found = pa.table(
            {
                "group": pa.array([group.id], pa.int64()),
                "partition": pa.array([-1], pa.int32()),
                "known": pa.array([group.by_text((known > 0).astype(np.int64)[group.tokens])], pa.list_(pa.int64())),
                "base": pa.array([group.by_text(np.log10(single)[group.tokens])], pa.list_(pa.float64())),
                "score": pa.array([group.by_text(own[group.pair])], pa.list_(pa.float64())),
                "seen": pa.array([np.packbits((pairs > 0)[group.pair]).tobytes()], pa.binary()),
            }
        )
        return pa.concat_tables([asked, found], promote_options="default")

    weighing = stored(_by_group(groups, counted.drop("tally"), weigh, _WEIGHING), "ngram-findings")
    requests = weighing.where("partition >= 0").select("group", "partition", "items", "amounts")
    weights = stored(_weighed(requests), "backoff-weights")

    def score(row: pa.Table, replies: pa.Table) -> pa.Table:
        group = _Group(row)
        replies = replies.sort_by("partition")
        found, replies = replies.slice(0, 1), replies.slice(1)
        place = _placed(group.contexts, np.zeros(len(group.contexts), dtype=np.int64), partitions)[0]
        weights = np.empty((len(group.contexts), 2))
        weights[place] = replies.column("weights").combine_chunks().flatten().to_numpy().reshape(-1, 2)
        seen = np.unpackbits(np.frombuffer(found.column("seen")[0].as_py(), dtype=np.uint8), count=len(group.tokens))
        own = found.column("score").combine_chunks().flatten().to_numpy()
        return pa.table(
            {
                "doc_id": group.ids,
                "training": pa.array(group.training),
                "n_tokens": pa.array(group.lengths),
                "n_known": found.column("known").combine_chunks().flatten(),
                "train_tokens": pa.array(np.full(len(group.ids), int(totals.tokens))),
                "base_score": found.column("base").combine_chunks().flatten(),
                "score": pa.array(own + group.by_text(weights[group.before, 1 - seen])),
            }
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    findings = weighing.where("partition < 0").drop("items", "amounts")
    return _by_group(groups, findings.unionByName(weights, allowMissingColumns=True), score, schema)


def _backoff(kept: np.ndarray, lower: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Log10 factors of words after a word: of a seen word's discounted count, and of an unseen word's unigram probability.

    ``kept`` and ``total`` are the discounted and the plain count of all words seen after the
    first word, ``lower`` their unigram probability. Where no count was discounted, one more
    occurrence is set aside for unseen words.
    """
    whole = np.where(total - kept < 1e-9, total + 1, total)
    backoff = np.where(total > 0, (whole - kept) / np.maximum(whole, 1) / np.maximum(1 - lower, 1e-300), 1.0)
    return np.stack([-np.log10(np.maximum(whole, 1)), np.log10(backoff)], axis=1)


def _totals(counted: DataFrame, partitions: int) -> Totals:
    """Corpus-wide totals, from the tallies of the partitions."""
    fields = [F.sum(F.col("tally")[n]) for n in range(RELIABLE + 4)]
    tallies = counted.where("tally is not null").groupBy(F.col("partition") >= partitions).agg(*fields).collect()
    by_order = {above: np.array(values, dtype=float) for above, *values in tallies}
    single, bigrams = (by_order.get(above, np.zeros(RELIABLE + 4)) for above in (False, True))
    return Totals(single[-1], single[1:-1].sum(), good_turing(np.append(0.0, bigrams[1 : RELIABLE + 2])))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of every document, learnt from those whose crc32(doc_id) mod 7 is not 2.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.
    """
    docs = read_table(spark, base_dir, "documents")
    found = katz_scores(docs, F.crc32(F.col("doc_id").cast("string")) % 7 != 2)
    return found.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
