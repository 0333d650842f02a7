"""Token counts per document section, from one encoding of the whole document.

A document is encoded once, and each token's character span is joined with the spans of the
document's sections. Encoding sections on their own would give other tokens at their edges and
counts that do not add up; here the counts of a document's sections sum to its tokens.

A token that crosses a boundary belongs to the section with most of its characters, the
earlier one of equals. Characters outside every section belong to the section None.

The tokens of a byte-level vocabulary cover a text without gaps, so their spans follow from
their lengths. Spans are kept in UTF-8 bytes, because a token may end within a character.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from rivulet.sources.tables import read_table

Sections = Callable[[str], list[tuple[str, int, int]]]

_PARAGRAPH = re.compile(r"[^\n]*\n|[^\n]+")


def title_and_body(text: str) -> list[tuple[str, int, int]]:
    """The first line as ``title`` and the rest as ``body``; the line break belongs to the title."""
    end = text.find("\n") + 1 or len(text)
    return [(name, a, b) for name, a, b in (("title", 0, end), ("body", end, len(text))) if a < b]


def paragraphs(text: str) -> list[tuple[str, int, int]]:
    """Every line as a section named by its number from 1."""
    return [(str(n), m.start(), m.end()) for n, m in enumerate(_PARAGRAPH.finditer(text), 1)]


def attribute(offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each token span the number of its section, or -1.

    Sections are in order and do not overlap. A token without characters belongs to the section
    that holds its position.
    """
    begin, end = offsets[:, 0], np.maximum(offsets[:, 1], offsets[:, 0] + 1)
    first = np.searchsorted(ends, begin, side="right")
    last = np.searchsorted(starts, end, side="left") - 1
    owner = np.where(first <= last, first, -1)
    for token in np.flatnonzero(last > first):
        span = np.arange(first[token], last[token] + 1)
        shared = np.minimum(ends[span], end[token]) - np.maximum(starts[span], begin[token])
        owner[token] = span[int(np.argmax(shared))]
    return owner


# How a text is cut before byte pairs are merged, as the rank files were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A long run of blanks, which the tokenizer's search would have to step back through.
_BLANKS = re.compile(r"[^\S\x1c-\x1f]{1000,}")

_loaded: dict[str, tuple] = {}


def _tokenizer(path: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding, np.ndarray]:
    """The tokenizer of a rank file, the same for blanks alone, and the bytes in each token; loaded once."""
    if path not in _loaded:
        _loaded[path] = _load(path)
    return _loaded[path]


def _load(path: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding, np.ndarray]:
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}
    lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
    lengths[list(ranks.values())] = [len(token) for token in ranks]
    whole, blanks = (tiktoken.Encoding(path, pat_str=cut, mergeable_ranks=ranks, special_tokens={}) for cut in (PATTERN, r"\s+"))
    return whole, blanks, lengths


def _encode(text: str, path: str) -> list[int]:
    """Tokens of a text. Long runs of blanks are cut out where ``PATTERN`` cuts them, so tokens stay the same."""
    whole, blanks, _ = _tokenizer(path)
    tokens, done = [], 0
    for run in _BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))  # the last blank goes with what follows
        tokens += whole.encode_ordinary(text[done : run.start()])
        tokens += blanks.encode_ordinary(text[run.start() : end])
        done = end
    return tokens + whole.encode_ordinary(text[done:])


def _byte_places(text: str, places: list[int]) -> np.ndarray:
    """Places in a text, in ascending order, as offsets into its UTF-8 bytes."""
    if text.isascii():
        return np.array(places, dtype=np.int64)
    sizes = [len(text[a:b].encode()) for a, b in zip([0, *places], places, strict=False)]
    return np.cumsum(np.array(sizes, dtype=np.int64))


def count_sections(text: str, path: str, sections: Sections) -> list[tuple]:
    """(section, first_char, n_chars, n_tokens, document_tokens) for every section of a text."""
    lengths = _tokenizer(path)[-1]
    ends = np.cumsum(lengths[_encode(text, path)])
    spans = sections(text)
    places = _byte_places(text, [place for _, a, b in spans for place in (a, b)])
    offsets = np.stack((np.concatenate(([0], ends[:-1])), ends), axis=1) if len(ends) else np.zeros((0, 2), dtype=np.int64)
    counts = np.bincount(attribute(offsets, places[::2], places[1::2]) + 1, minlength=len(spans) + 1)
    found = [(name, a, b - a, int(n), len(ends)) for (name, a, b), n in zip(spans, counts[1:], strict=True)]
    return found if found and not counts[0] else [*found, (None, None, None, int(counts[0]), len(ends))]


def section_tokens(docs: DataFrame, tokenizer_path: str, sections: Sections = title_and_body) -> DataFrame:
    """(doc_id, section, first_char, n_chars, n_tokens, document_tokens) for every section.

    ``tokenizer_path`` is a file of byte-pair ranks that every worker can read. A null or empty
    text has one row without a section and with 0 tokens. Repeated rows stay repeated.
    """

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [count_sections(text or "", tokenizer_path, sections) for text in part.column(1).to_pylist()]
            owners = pa.array(np.repeat(np.arange(len(found)), [len(rows) for rows in found]))
            columns = list(zip(*(row for rows in found for row in rows), strict=True)) or [()] * 5
            kinds = [pa.string(), *[pa.int64()] * 4]
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(owners), *(pa.array(values, kind) for values, kind in zip(columns, kinds, strict=True))],
                names=["doc_id", "section", "first_char", "n_chars", "n_tokens", "document_tokens"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, section string, first_char long, n_chars long, n_tokens long, document_tokens long"
    )


def document_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of the title and the body of every document.

    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken``; it defaults to the environment's TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return section_tokens(read_table(spark, base_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"))
