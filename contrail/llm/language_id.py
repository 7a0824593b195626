"""Language identification by unigram pieces, summed over all segmentations of each word.

Every language has a probability for each piece of one fixed public vocabulary. A word's probability is the
sum over all ways to split it into pieces, found by a forward pass over its bytes; no single tokenisation is
preferred. The probabilities are fitted by expectation maximisation on the words of labelled texts.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.samples import fold, labelled_sample

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Labelled texts per language that a model is fitted on, at most.
SAMPLE = 500
#: Longer words are first cut where no piece of the vocabulary could cross; that does not change their probability.
SHORT = 24
ROUNDS = 4
#: Words whose scores a task remembers; cleared when full.
REMEMBERED = 400_000
UNKNOWN = "und"

LETTER = regex.compile(r"\p{L}")
#: ASCII other than letters separates words. Each word keeps one space in front.
_SEPARATE = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
_BASE = 0x9E3779B97F4A7C15


def words(text: str) -> list[bytes]:
    """Lower-case words as bytes, each with a space in front."""
    return [b" " + w for w in text.lower().encode().translate(_SEPARATE).split()]


@dataclass(frozen=True)
class Pieces:
    """A vocabulary as sorted 64-bit hashes, and the length of the longest piece that a word can hold."""

    hashes: np.ndarray
    longest: int

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each piece, or -1."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)


def _longer(hashes: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of strings that grow by one byte each."""
    return (hashes ^ (hashes >> np.uint64(29))) * np.uint64(_BASE) + last + np.uint64(1)


def hashed_pieces(vocabulary: set[bytes]) -> Pieces:
    """The given pieces, in the form that words are searched for them."""
    pieces = sorted(vocabulary, key=len)
    sizes = np.array([len(p) for p in pieces])
    text = np.frombuffer(b"".join(p.ljust(sizes[-1]) for p in pieces), np.uint8).reshape(len(pieces), -1)
    hashes = np.zeros(len(pieces), np.uint64)
    for k in range(sizes[-1]):
        own = sizes > k
        hashes[own] = _longer(hashes[own], text[own, k])
    # A word has a space only in front and no other separator.
    fits = [len(p) for p in pieces if b" " not in (p[:1].strip() + p[1:]).translate(_SEPARATE)]
    return Pieces(np.sort(hashes), max(fits))


def load_pieces(path: str) -> Pieces:
    """All pieces of a vocabulary file in lower case, and every single byte."""
    with open(path, "rb") as lines:
        return hashed_pieces({base64.b64decode(line.split()[0]).lower() for line in lines} | {bytes([b]) for b in range(256)})


def segments(word: bytes, pieces: Pieces) -> list[bytes]:
    """A word cut at every place that no piece of the vocabulary crosses."""
    text = np.frombuffer(word, np.uint8)
    crossed, hashes = np.zeros(len(word) + 1, np.int32), np.zeros(len(word), np.uint64)
    for size in range(1, min(pieces.longest, len(word)) + 1):
        hashes = _longer(hashes[: len(word) - size + 1], text[size - 1 :])
        start = np.flatnonzero(pieces.find(hashes) >= 0)
        crossed[start + 1] += 1
        crossed[start + size] -= 1
    cuts = [*np.flatnonzero(np.cumsum(crossed)[:-1] == 0).tolist(), len(word)]
    return [word[a:b] for a, b in zip(cuts, cuts[1:])]


def _parts(word: bytes, pieces: Pieces) -> list[bytes]:
    return [word] if len(word) <= SHORT else segments(word, pieces)


def _piece_table(parts: list[bytes], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of the parts, and the vocabulary number of each part's bytes [i, i + k], or -1."""
    sizes = np.array([len(p) for p in parts])
    width = int(sizes.max())
    longest = min(width, pieces.longest)
    text = np.frombuffer(b"".join(p.ljust(width + longest) for p in parts), np.uint8).reshape(len(parts), -1)
    at, hashes = np.full((longest, len(parts), width), -1, np.int32), np.zeros((len(parts), width), np.uint64)
    for k in range(longest):
        hashes = _longer(hashes, text[:, k : k + width])
        at[k] = np.where(np.arange(width) + k < sizes[:, None], pieces.find(hashes), -1)
    return sizes, np.ascontiguousarray(at.transpose(1, 2, 0))


def _forward(sizes: np.ndarray, at: np.ndarray, probabilities: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each part's first i bytes, for every i and language, and the logarithm of what it was divided by.

    The last row of probabilities is 0. Every 16 bytes the values are brought back to about 1, so that long
    parts do not run out of range; up to ``SHORT`` bytes there is no need, and nothing is divided.
    """
    count, width, longest = at.shape
    total, divided = np.zeros((width + 1, count, probabilities.shape[1])), np.zeros((count, probabilities.shape[1]))
    total[0] = 1
    used = np.flatnonzero((at >= 0).any(axis=(0, 1))).tolist()
    for i in range(width):
        if i % 16 == 0 and width > SHORT:
            most = total[i : i + longest + 1].max(axis=0)
            open_ = (sizes >= i)[:, None] & (most > 0)
            most = np.where(open_, most, 1)
            total[i : i + longest + 1] /= most
            divided += np.log(most)
        for k in used:
            if k < width - i:
                total[i + k + 1] += total[i] * probabilities[at[:, i, k]]
    return total, divided


def part_scores(parts: list[bytes], pieces: Pieces, probabilities: np.ndarray) -> np.ndarray:
    """Log-probability of each part in each language, all segmentations summed."""
    sizes, at = _piece_table(parts, pieces)
    total, divided = _forward(sizes, at, probabilities)
    return np.log(total[sizes, np.arange(len(parts))]) + divided


def _batches(parts: list[bytes], pieces: Pieces) -> Iterator[list[bytes]]:
    """Parts in the given order, by length, as many at a time as fit the tables of about 5,000 short words."""
    a = 0
    while a < len(parts):
        b = a + 5000
        while b > a + 1 and len(parts[min(b, len(parts)) - 1]) * min(len(parts[min(b, len(parts)) - 1]), pieces.longest) * (b - a) > 5000 * SHORT**2:
            b = a + (b - a) // 2
        yield parts[a:b]
        a = b


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, vocabulary, and piece probabilities by vocabulary index and language."""

    languages: list[str]
    pieces: Pieces
    probabilities: np.ndarray


def _learned_parts(text: str, pieces: Pieces) -> Iterator[bytes]:
    """Parts to learn from; a stretch that pieces cross everywhere, such as one letter repeated, is learned in short parts."""
    for word in words(text):
        for part in _parts(word, pieces):
            yield from (part[k : k + SHORT] for k in range(0, len(part), SHORT))


def fit_languages(texts: dict[str, list[str]], pieces: Pieces) -> LanguageModel:
    """Fit piece probabilities of each language on its texts. Without any, the model names no language."""
    languages = sorted(texts)
    counts = [Counter(p for t in texts[x] for p in _learned_parts(t, pieces)) for x in languages]
    every = sorted(set().union(*counts), key=lambda p: (len(p), p))
    weights = np.array([[c[p] for c in counts] for p in every], float).reshape(len(every), len(languages))
    probabilities = np.full((len(pieces.hashes) + 1, len(languages)), 1 / len(pieces.hashes))
    probabilities[-1] = 0
    for _ in range(ROUNDS):
        expected = np.full_like(probabilities, 0.01)  # unseen pieces stay possible
        for a in range(0, len(every), 10_000):
            sizes, at = _piece_table(every[a : a + 10_000], pieces)
            ahead, _ = _forward(sizes, at, probabilities)
            count, width, longest = at.shape
            behind = np.zeros_like(ahead)
            behind[sizes, np.arange(count)] = 1
            share = weights[a : a + 10_000] / ahead[sizes, np.arange(count)]
            for i in range(width - 1, -1, -1):
                for k in range(min(longest, width - i)):
                    use = probabilities[at[:, i, k]] * behind[i + k + 1]
                    behind[i] += use
                    use *= ahead[i] * share
                    for j in range(len(languages)):
                        expected[:, j] += np.bincount(at[:, i, k] % len(expected), use[:, j], len(expected))
        expected[-1] = 0
        probabilities = expected / expected.sum(axis=0)
    return LanguageModel(languages, pieces, probabilities)


class _Judge:
    """Scores texts; remembers the scores of word parts between calls."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.index: dict[bytes, int] = {}
        self.scores = np.zeros((REMEMBERED, len(model.languages)))

    def _learn(self, every: set[bytes]) -> None:
        new = every.difference(self.index)
        if len(self.index) + len(new) > REMEMBERED:
            self.index.clear()
            new = every
            if len(new) > len(self.scores):
                self.scores = np.zeros((len(new), len(self.model.languages)))
        for some in _batches(sorted(new, key=len), self.model.pieces):
            at = len(self.index)
            self.scores[at : at + len(some)] = part_scores(some, self.model.pieces, self.model.probabilities)
            self.index.update(zip(some, range(at, at + len(some))))

    def __call__(self, texts: list[str]) -> Iterator[tuple[str, float]]:
        """Language and score of each text."""
        split = [words(t) if self.model.languages and LETTER.search(t) else [] for t in texts]
        split = [own if max(map(len, own), default=0) <= SHORT else [p for w in own for p in _parts(w, self.model.pieces)] for own in split]
        self._learn({p for own in split for p in own})
        for own in split:
            if not own:
                yield UNKNOWN, 0.0
                continue
            total = self.scores[list(map(self.index.__getitem__, own))].sum(axis=0)
            best = int(total.argmax())
            yield self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def _identify(model: LanguageModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = _Judge(model)
        for batch in batches:
            for a in range(0, batch.num_rows, 200):
                part = batch.slice(a, 200)
                found = list(judge(part.column(1).fill_null("").to_pylist()))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())], ["key", "lang_pred", "score"])

    return run


def identify_languages(documents: DataFrame, model: LanguageModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The most probable language of each whole text: (``key``, lang_pred, score), one row per input row.

    ``score`` is that language's share of the probability of all languages. A null text, or one without a
    letter, is ``und`` with score 0, and so is every text if the model has no language. Ties go to the first language in order. Other columns are ignored.
    """
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(_identify(model), "key long, lang_pred string, score double").withColumnRenamed("key", key)


def with_known_language(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The documents for which a language can be named, with all their columns as they are.

    A model without languages names none, so it leaves out only documents without a letter, as any model does.
    """
    at = documents.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = _Judge(model)
        for batch in batches:
            for a in range(0, batch.num_rows, 200):
                part = batch.slice(a, 200)
                texts = part.column(at).fill_null("").to_pylist()
                known = [x != UNKNOWN for x, _ in judge(texts)] if model.languages else [LETTER.search(t) is not None for t in texts]
                yield part.filter(pa.array(known, pa.bool_()))

    return documents.mapInArrow(run, documents.schema)


def fit_document_languages(documents: DataFrame, vocabulary_path: str) -> LanguageModel:
    """A model of the languages that ``documents`` names in ``lang``, learned on three of four folds."""
    learned = documents.filter(fold("doc_id", 4) != 2)
    return fit_languages(labelled_sample(learned, "doc_id", "text", "lang", SAMPLE), load_pieces(vocabulary_path))


def document_languages(spark, base_dir: str) -> DataFrame:
    """Predicted language of each document, with the vocabulary file in the folder TOKENIZER_DIR names."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    model = fit_document_languages(documents, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return identify_languages(documents, model).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
