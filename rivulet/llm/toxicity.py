"""Toxicity of whole documents: a subsequence-kernel support vector machine over words.

Two words are alike when they share many four-character subsequences, each weighted by
``DECAY`` per character it spans, so an insult stays recognisable with characters inserted
into it or with a changed ending. The kernel is approximated from landmark words (Nystroem),
and a linear support vector machine separates, in labelled text, the words that make a
document toxic from those of harmless documents. A document is as toxic as its worst word.

Which words of a toxic document are to blame is not labelled. Training starts from the words
seen mostly in toxic documents and then alternates between fitting the machine and picking
each document's highest-scoring word.

A subsequence's weight in the fitted machine does not depend on the word it stands in, so the
machine is one table over hashed four-character subsequences, small enough for every task, and
scoring looks up each subsequence of a text once.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.labelled import labelled_texts
from rivulet.llm.textcodes import CHUNK_BYTES, IS_BLANK, LOWER, text_bytes
from rivulet.sources.tables import read_table

DECAY = 0.6
# Most characters that one subsequence may span.
SPAN = 6
# Documents of each label that the machine is fitted on, and landmark words of the kernel.
TRAINING_DOCUMENTS = 2000
LANDMARKS = 128
# Times the machine is fitted, and words blamed in each toxic document.
ROUNDS = 3
BLAMED_PER_TEXT = 3
BIAS = 1.0
FALSE_ALARM_COST = 3

_STEPS = [(i, j, k) for i in range(1, SPAN) for j in range(1, SPAN) for k in range(1, SPAN) if i + j + k < SPAN]
_LETTERS = 64
_TABLE_SIZE = 1 << 18
_SKIPPED = 255


def _letter_classes() -> np.ndarray:
    """Class of each lower-cased byte: letters and digits their own, other ASCII skipped."""
    classes = np.full(256, _SKIPPED, dtype=np.uint8)
    classes[97:123] = np.arange(26)
    classes[48:58] = 26 + np.arange(10)
    classes[128:] = 36 + np.arange(128) % 28
    return classes


_CLASSES = _letter_classes()


class _Letters(NamedTuple):
    """Letter classes of a run of text without skipped characters, and the word of each."""

    letter: np.ndarray
    word: np.ndarray
    words: int


def _letters(data: np.ndarray, starts: np.ndarray) -> tuple[_Letters, np.ndarray]:
    """Letters of all words of the texts that begin at ``starts``, and each word's text."""
    blank = IS_BLANK[data]
    opens = blank.copy()
    opens[starts[starts < len(data)]] = True
    kept = np.flatnonzero(~blank & (_CLASSES[LOWER[data]] != _SKIPPED))
    run = np.cumsum(opens)[kept]
    new = np.ones(len(run), dtype=bool)
    new[1:] = run[1:] != run[:-1]
    text = np.searchsorted(starts, kept[new], side="right") - 1
    word = np.cumsum(new) - 1
    return _Letters(_CLASSES[LOWER[data[kept]]].astype(np.int64), word, int(new.sum())), text


def _subsequences(run: _Letters) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """(word, subsequence number, weight) for each way to step through four letters."""
    found = []
    for steps in _STEPS:
        reach = sum(steps)
        if len(run.letter) <= reach:
            continue
        inside = np.flatnonzero(run.word[:-reach] == run.word[reach:])
        number, at = run.letter[inside], inside
        for step in steps:
            at = at + step
            number = number * _LETTERS + run.letter[at]
        number = (number * 2654435761 >> 11) & (_TABLE_SIZE - 1)
        found.append((run.word[inside], number, DECAY ** (reach - 3)))
    return found


def _word_scores(run: _Letters, table: np.ndarray) -> np.ndarray:
    """Table weights summed over each word's subsequences, for its length's kernel norm."""
    total, norm = np.zeros(run.words), np.zeros(run.words)
    for word, number, weight in _subsequences(run):
        total += weight * np.bincount(word, weights=table[number], minlength=run.words)
        norm += weight**2 * np.bincount(word, minlength=run.words)
    return total / np.sqrt(np.maximum(norm, 1.0))


def worst_word_scores(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """Highest word score of each text; -1 for a text without scored words."""
    data, bounds = text_bytes(texts)
    worst = np.full(len(texts), -1.0)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES // 2, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        run, text = _letters(data[bounds[first] : bounds[last]], bounds[first:last] - bounds[first])
        np.maximum.at(worst, first + text, _word_scores(run, table))
        first = last
    return worst


def _run(terms: list[str]) -> _Letters:
    return _letters(np.frombuffer(" ".join(terms).encode(), dtype=np.uint8), np.array([0]))[0]


class _Landmarks(NamedTuple):
    """Subsequence weights of the landmarks, a column of unit norm for each.

    ``row`` gives a subsequence's row in ``weights``; all that no landmark has share the first,
    which is zero.
    """

    row: np.ndarray
    weights: np.ndarray


def _landmarks(terms: list[str]) -> _Landmarks:
    run = _run(terms)
    found = _subsequences(run)
    numbers = np.unique(np.concatenate([number for _, number, _ in found]))
    row = np.zeros(_TABLE_SIZE, dtype=np.int32)
    row[numbers] = np.arange(1, len(numbers) + 1)
    weights, norm = np.zeros((len(numbers) + 1, run.words)), np.zeros(run.words)
    for word, number, weight in found:
        np.add.at(weights, (row[number], word), weight)
        norm += weight**2 * np.bincount(word, minlength=run.words)
    return _Landmarks(row, weights / np.sqrt(np.maximum(norm, 1.0)))


def _kernel(terms: list[str], landmarks: _Landmarks) -> np.ndarray:
    """Kernel of every term with every landmark."""
    run = _run(terms)
    total, norm = np.zeros((run.words, landmarks.weights.shape[1])), np.zeros(run.words)
    for word, number, weight in _subsequences(run):
        begin = np.flatnonzero(np.diff(word, prepend=-1))
        total[word[begin]] += weight * np.add.reduceat(landmarks.weights[landmarks.row[number]], begin)
        norm += weight**2 * np.bincount(word, minlength=run.words)
    return total / np.sqrt(np.maximum(norm, 1.0))[:, None]


def _fit_machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps on its margin violators."""
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        active = y * (x @ weights) < 1
        scaled = x[active] * cost[active, None]
        solved = np.linalg.solve(np.eye(x.shape[1]) + scaled.T @ x[active], scaled.T @ y[active])
        if np.allclose(solved, weights, atol=1e-6):
            break
        weights = solved
    return weights


class ToxicityModel(NamedTuple):
    """Weight of every hashed four-letter subsequence, and the logistic scale of a text's worst word."""

    table: np.ndarray
    slope: float
    middle: float

    def probability(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (worst - self.middle), -30, 30)))


_TERM = re.compile(r"[^\W_]{4,}")


def fit_toxicity(sample: list[tuple[str, int]]) -> ToxicityModel | None:
    """Fit on (text, label) pairs; None unless both labels occur with words."""
    bags = [(sorted(set(_TERM.findall(text.lower()))), label) for text, label in sample]
    bags = [(terms, label) for terms, label in bags if terms]
    seen = {value: Counter(t for terms, label in bags if label == value for t in terms) for value in (0, 1)}
    toxic = [terms for terms, label in bags if label == 1]
    if not toxic or not seen[0]:
        return None
    harmless = len(bags) - len(toxic)

    def blame(term: str) -> float:
        ratio = (seen[1][term] / len(toxic)) / ((seen[0][term] + 0.5) / harmless)
        return seen[1][term] * math.log(max(ratio, 1e-9))

    score = {term: blame(term) for term in seen[1]}
    suspects = {term for term in seen[1] if score[term] > 0 and seen[0][term] * len(toxic) * 5 <= seen[1][term] * harmless}
    clean = [term for term, _ in sorted(seen[0].items(), key=lambda x: (-x[1], x[0]))]
    clean = clean[:2000] + clean[2000 :: max(1, len(clean) // 4000)]
    for _ in range(ROUNDS):
        blamed: Counter[str] = Counter()
        for terms in toxic:
            worst = sorted((t for t in terms if t in suspects), key=lambda t: (-score[t], t))[:BLAMED_PER_TEXT]
            blamed.update(worst)
        guilty = [t for t in sorted(blamed, key=lambda t: (-blamed[t], t)) if blamed[t] > 1] or sorted(blamed)
        if not guilty:
            return None
        others = [t for t in clean if t not in blamed]
        terms = guilty[: LANDMARKS * 3 // 4]
        terms += others[: LANDMARKS - len(terms)]
        landmarks = _landmarks(terms)
        values, vectors = np.linalg.eigh(_kernel(terms, landmarks))
        kept = values > 1e-4 * values[-1]
        whiten = vectors[:, kept] / np.sqrt(values[kept])
        x = np.hstack([_kernel(guilty + others, landmarks) @ whiten, np.full((len(guilty) + len(others), 1), BIAS)])
        guilt = np.arange(len(x)) < len(guilty)
        cost = np.where(guilt, [10.0 * min(blamed[t], 20) for t in guilty] + [0.0] * len(others), 10.0)
        weights = _fit_machine(x, np.where(guilt, 1.0, -1.0), cost)
        table = (landmarks.weights @ (whiten @ weights[:-1]))[landmarks.row]
        known = list(dict.fromkeys([*seen[1], *seen[0]]))
        score = dict(zip(known, _word_scores(_run(known), table), strict=True))
        clean = list(dict.fromkeys(clean + sorted(seen[0], key=lambda t: (-score[t], t))[:1000]))
    worst = worst_word_scores(pa.array([text for text, _ in sample]), table)
    return ToxicityModel(table, *_scale(worst, np.array([label for _, label in sample])))


def _scale(worst: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Logistic slope, and the middle at which the labels are split best.

    A harmless document taken for toxic counts ``FALSE_ALARM_COST`` times a missed toxic one.
    """
    order = np.argsort(worst)
    worst, label = worst[order], label[order]
    missed = np.cumsum(label == 1) / max(1, (label == 1).sum())
    false = 1 - np.cumsum(label == 0) / max(1, (label == 0).sum())
    worst = np.append(worst, worst[-1] + 1)
    best = int(np.argmin(missed + FALSE_ALARM_COST * false))
    return 3.0, float(worst[best] + worst[best + 1]) / 2


def training_row() -> Column:
    """True for the documents whose labels may be learnt from; the others are held out."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 != 0


def toxicity_of(docs: DataFrame, labels: DataFrame, text: str = "text") -> Column:
    """Probability that a text is toxic, as a column expression for ``text``.

    The machine is fitted on at most ``TRAINING_DOCUMENTS`` documents of each label. Null and
    empty texts, and texts without a word of four letters, score lowest. Without documents of
    both labels every score is 0.
    """
    sample = labelled_texts(docs, labels, "toxic", TRAINING_DOCUMENTS, training_row()).collect()
    model = fit_toxicity(sorted((row["text"], row["label"]) for row in sample))
    if model is None:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(worst_word_scores(texts, model.table)))

    return toxicity(F.col(text))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose toxicity is below ``threshold``, with all their columns."""
    return docs.where(toxicity_of(docs, labels) < threshold)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, with the documents held out from training marked.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.5). A null
    doc_id is never learnt from and counts as held out.
    """
    docs = read_table(spark, base_dir, "documents")
    score = toxicity_of(docs, read_table(spark, base_dir, "labels"))
    return docs.select(
        "doc_id", (~F.coalesce(training_row(), F.lit(False))).alias("held_out"), score.alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
