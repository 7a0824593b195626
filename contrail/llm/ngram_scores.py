"""Language-model scores from a log-frequency Bloom filter of word-pair counts.

A pair that occurs c times in the training texts enters the filter once for each doubling: as levels 1 to
1 + log2(c). Probing the levels until one is missing gives its count, rounded down to a power of two; a
false hit gives a little too much, never too little. The exact count of each word stands beside the filter.

The probability of word w after v mixes the pair's count with the word's own probability p(w) by weight
``PRIOR``: (count(v w) + PRIOR * p(w)) / (count(v) + PRIOR). Its logarithm splits into terms that belong to one
word each, so the model can be cut into parts by word and a text's score is the sum over the parts. The filter
is broadcast while it is small; a larger one stays where it is and the texts' words are sent to its parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.samples import fold
from contrail.llm.tables import Stored, group_count
from contrail.llm.text_arrays import mix, row_groups, text_bytes, word_hashes

#: Weight of a word's own probability, in occurrences of the word before it.
PRIOR = 10.0
#: Filter bits per stored level, and bits set for each; a missing level is found by mistake about once in 80 times.
BITS, HASHES = 12, 5
#: Text that one part of the model is counted from, and that is hashed at a time.
PART_BYTES, RUN_BYTES = 8 << 20, 2 << 20
#: The largest model that is broadcast, in bytes.
BROADCAST_BYTES = 256 << 20
#: A word is frequent if more than one in so many tokens is it; so there are fewer frequent words than this.
FREQUENT = 100_000
#: Words of texts that one task looks up at a time in a model too large to broadcast.
DEALT_WORDS = 4_000_000

START, END = np.uint64(1), np.uint64(2)
_ODD = 0x9E3779B97F4A7C15


def token_runs(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of texts: first row, token hashes (each text's words and one end), hashes of the pairs that end in them, row offsets."""
    data, offsets = text_bytes(column)
    for a, b in row_groups(offsets, RUN_BYTES):
        words, at = word_hashes(data, offsets[a : b + 1])
        tokens = np.insert(words, at[1:], END)
        at = at + np.arange(len(at))
        before = np.concatenate([[START], tokens[:-1]])
        before[at[:-1]] = START
        yield a, tokens, mix(mix(before) + tokens), at


def _counted(hashes: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in order, and how often each occurs."""
    if counts is None:
        return np.unique(hashes, return_counts=True)
    order = np.argsort(hashes, kind="stable")
    hashes, counts = hashes[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(hashes)])
    return hashes[first], np.add.reduceat(counts, first) if len(first) else counts


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part of each hash: parts are equal ranges of the hashes, in order."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def _places(pairs: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """For each pair's level, 32 bits that choose a filter word, and the bits to set in it."""
    spread = mix(pairs + np.uint64(level * _ODD % 2**64))
    bits = np.zeros(len(pairs), np.uint64)
    for k in range(HASHES):
        bits |= np.uint64(1) << ((spread >> np.uint64(6 * k)) & np.uint64(63))
    return spread >> np.uint64(32), bits


def build_filter(pairs: np.ndarray, counts: np.ndarray, bits_each: int = BITS) -> np.ndarray:
    """The filter words that hold every pair's count."""
    levels = np.frexp(counts.astype(float))[1]
    filled = np.zeros(max(1, ceil(int(levels.sum()) * bits_each / 64)), np.uint64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        place, bits = _places(pairs[levels >= level], level)
        np.bitwise_or.at(filled, (place * np.uint64(len(filled)) >> np.uint64(32)).astype(np.int64), bits)
    return filled


@dataclass(frozen=True)
class Tallies:
    """Words in order with their counts, and the filters of one or more parts, one after another."""

    words: np.ndarray
    counts: np.ndarray
    filters: np.ndarray
    sizes: np.ndarray

    def word_counts(self, words: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.counts[at], 0).astype(np.int64)

    def pair_counts(self, pairs: np.ndarray, part: np.ndarray) -> np.ndarray:
        """Each pair's count, rounded down to a power of two, by probing level after level."""
        starts = np.cumsum(self.sizes) - self.sizes
        found, left, level = np.zeros(len(pairs)), np.arange(len(pairs)), 1
        while len(left) and level < 64:
            place, bits = _places(pairs[left], level)
            own = part[left].astype(np.int64)
            at = starts[own] + (place * self.sizes[own].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
            left = left[self.filters[at] & bits == bits]
            found[left] = 2.0 ** (level - 1)
            level += 1
        return found


@dataclass(frozen=True)
class NgramModel:
    """Totals of the training texts, their frequent words, and a stored table with one row per part."""

    texts: int
    tokens: int
    distinct: int
    parts: int
    frequent: Tallies
    table: DataFrame
    size: int

    def part(self, tokens: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Where a pair is counted: with its last word, or by the pair itself if that word is frequent."""
        return _part(np.where(self.frequent.word_counts(tokens) > 0, pairs, tokens), self.parts)


def _packed(part: np.ndarray, parts: int, *arrays: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each part with the arrays' values that belong to it, as bytes."""
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    arrays = tuple(a[order] for a in arrays)
    for p in np.flatnonzero(np.diff(cuts)).tolist():
        own = slice(cuts[p], cuts[p + 1])
        yield pa.RecordBatch.from_pydict({"part": [p]} | {f"a{k}": pa.array([a[own].tobytes()], pa.binary()) for k, a in enumerate(arrays)})


def _unpacked(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(x.as_buffer(), kind) for x in table[name])])


def _count_words(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, tokens, _, _ in token_runs(batch.column(0)):
                words, counts = _counted(tokens)
                yield from _packed(_part(words, parts), parts, words, counts)

    return run


def _add_words(group: pa.Table) -> pa.Table:
    words, counts = _counted(_unpacked(group, "a0", np.uint64), _unpacked(group, "a1", np.int64))
    return pa.table({"part": group["part"][:1], "words": [words.tobytes()], "counts": [counts.tobytes()], "tokens": [int(counts.sum())], "distinct": [len(words)]})


def _frequent_words(least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = (np.frombuffer(b"".join(batch[c].to_pylist()), kind) for c, kind in (("words", np.uint64), ("counts", np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(words[counts > least].view(np.int64)), pa.array(counts[counts > least])], ["word", "count"])

    return run


def _count_pairs(model: NgramModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    frequent, parts = model.frequent, model.parts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, tokens, pairs, _ in token_runs(batch.column(0)):
                distinct, first, counts = np.unique(pairs, return_index=True, return_counts=True)
                hot = frequent.word_counts(tokens[first]) > 0
                yield from _packed(_part(np.where(hot, distinct, tokens[first]), parts), parts, distinct, counts.astype(np.uint32))

    return run


def _fill_part(bits: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A part's words and counts, the counts in as few bytes as they need, and its filter."""

    def run(words: pa.Table, pairs: pa.Table) -> pa.Table:
        part = (words if len(words) else pairs)["part"][:1]
        counts = _unpacked(words, "counts", np.int64)
        small = counts.astype(np.min_scalar_type(int(counts.max(initial=0))))
        own = _counted(_unpacked(pairs, "a0", np.uint64), _unpacked(pairs, "a1", np.uint32).astype(np.int64))
        return pa.table({"part": part, "words": [_unpacked(words, "words", np.uint64).tobytes()], "counts": [small.tobytes()], "filter": [build_filter(*own, bits).tobytes()]})

    return run


def learn_pairs(documents: DataFrame, text: str = "text", bits: int = BITS) -> NgramModel:
    """Count the words and pairs of all texts, with ``bits`` filter bits for each level of a pair.

    Null and empty texts count as one end.
    """
    texts = documents.select(F.col(text).alias("text"))
    parts = group_count(documents, text, PART_BYTES)
    packed = "part long, a0 binary, a1 binary"
    counted = texts.mapInArrow(_count_words(parts), packed).groupBy("part").applyInArrow(_add_words, "part long, words binary, counts binary, tokens long, distinct long")
    words = Stored(counted, "word_counts")
    tokens, distinct = (x or 0 for x in words.df.agg(F.sum("tokens"), F.sum("distinct")).first())
    frequent = words.df.select("words", "counts").mapInArrow(_frequent_words(tokens / FREQUENT), "word long, count long").toArrow()
    hashes, counts = (np.asarray(frequent[c].combine_chunks()) for c in ("word", "count"))
    order = np.argsort(hashes.view(np.uint64))
    none = np.zeros(0, np.uint64)
    common = Tallies(hashes.view(np.uint64)[order], counts[order], none, none)
    model = NgramModel(int(common.word_counts(np.array([END]))[0]), tokens, distinct, parts, common, words.df, 0)
    if tokens and not model.texts:  # texts so long that their ends are rare
        model = NgramModel(documents.count(), tokens, distinct, parts, common, words.df, 0)
    pairs = texts.mapInArrow(_count_pairs(model), packed).groupBy("part")
    filled = Stored(words.df.groupBy("part").cogroup(pairs).applyInArrow(_fill_part(bits), "part long, words binary, counts binary, filter binary"), "pair_filter")
    words.drop()
    size = filled.df.agg(F.sum(F.octet_length("words") + F.octet_length("counts") + F.octet_length("filter"))).first()[0] or 0
    return NgramModel(model.texts, tokens, distinct, parts, common, filled.df, size)


def _load(rows: dict[int, dict[str, bytes]], parts: int) -> Tallies:
    """Parts of the table as one model. A part that no training text touched has an empty filter.

    Takes the columns out of the rows one by one, so that little is in memory twice.
    """
    own = [rows.pop(p, None) or {"words": b"", "counts": b"", "filter": bytes(8)} for p in range(parts)]
    widths = [8 * len(r["counts"]) // len(r["words"]) if r["words"] else 1 for r in own]
    counts = np.concatenate([np.frombuffer(r.pop("counts"), f"u{size}") for r, size in zip(own, widths)])
    words = np.concatenate([np.frombuffer(r.pop("words"), np.uint64) for r in own])
    sizes = np.array([len(r["filter"]) // 8 for r in own], np.int64)
    return Tallies(words, counts, np.concatenate([np.frombuffer(r.pop("filter"), np.uint64) for r in own]), sizes)


def token_terms(model: NgramModel, tallies: Tallies, tokens: np.ndarray, pairs: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What each token adds to its text: whether it is known, the log of its own probability, and its share of the score."""
    count = np.maximum(tallies.word_counts(tokens), model.frequent.word_counts(tokens))
    own = (count + 1) / (model.tokens + model.distinct + 1)
    score = np.log10(PRIOR * own + tallies.pair_counts(pairs, part))
    # Every word but the end is also what the next token follows.
    return (count > 0).astype(np.int64), np.log10(own), score - np.where(tokens == END, 0, np.log10(count + PRIOR))


def _score_here(model: NgramModel, shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Score whole texts with the broadcast model."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = shared.value
        for batch in batches:
            for a, tokens, pairs, at in token_runs(batch.column(1)):
                known, base, score = (np.add.reduceat(x, at[:-1]) for x in token_terms(model, tallies, tokens, pairs, model.part(tokens, pairs)))
                score = score - np.log10(model.texts + PRIOR)
                columns = [np.diff(at), known, base, score]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, len(at) - 1), *map(pa.array, columns)], ["key", "n_tokens", "n_known", "base_score", "score"])

    return run


def _deal(model: NgramModel, copies: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The tokens of texts, packed for the part of the model that counts them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = (np.asarray(batch.column(k)) for k in (0, 1))
            for a, tokens, pairs, at in token_runs(batch.column(2)):
                row = np.repeat(np.arange(a, a + len(at) - 1), np.diff(at))
                for packed in _packed(model.part(tokens, pairs), model.parts, tokens, pairs, keys[row], texts[row]):
                    copy = int(keys[a] ^ texts[a]) % copies
                    yield packed.append_column("copy", pa.array([copy], pa.int32()))

    return run


def _score_part(model: NgramModel) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(dealt: pa.Table, own: pa.Table) -> pa.Table:
        tallies = _load({0: row for row in own.to_pylist()}, 1)
        out = []
        for row in dealt.to_batches(max_chunksize=1):
            tokens, pairs, keys, texts = (_unpacked(pa.table(row), f"a{k}", kind) for k, kind in enumerate((np.uint64, np.uint64, np.int64, np.int64)))
            terms = token_terms(model, tallies, tokens, pairs, np.zeros(len(tokens), np.int64))
            first = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (texts[1:] != texts[:-1])]))
            out.append([keys[first], texts[first], np.diff([*first, len(keys)]), *(np.add.reduceat(x, first) for x in terms), np.add.reduceat(tokens == END, first, dtype=np.int64)])
        names = ("key", "content", "n_tokens", "n_known", "base_score", "score", "ends")
        columns = map(np.concatenate, zip(*out)) if out else [np.zeros(0)] * len(names)
        kinds = (np.int64,) * 4 + (float, float, np.int64)
        return pa.table({n: c.astype(k) for n, c, k in zip(names, columns, kinds)})

    return run


def score_texts(documents: DataFrame, model: NgramModel, text: str = "text", key: str = "doc_id", broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Log10 probability of each whole text: (``key``, n_tokens, n_known, base_score, score), one row per input row.

    Tokens are the text's words, A to Z in lower case, and one end; a null or empty text is just an end.
    ``n_known`` counts those in the training texts, ``base_score`` adds up the words' own probabilities (add-one
    estimates), and ``score`` is the model's. Without training texts both are 0. Other columns are ignored.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    plain = NgramModel(model.texts, model.tokens, model.distinct, model.parts, model.frequent, None, model.size)
    if model.size <= broadcast_bytes:
        shared = spark.sparkContext.broadcast(_load({r.part: r.asDict() for r in model.table.toLocalIterator()}, model.parts))
        return rows.mapInArrow(_score_here(plain, shared), "key long, n_tokens long, n_known long, base_score double, score double").withColumnRenamed("key", key)
    # A part holds no more than its share of rare words and of pairs, so its tokens spread over some copies of it.
    copies = max(1, ceil((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / (4 * DEALT_WORDS * model.parts)))
    # Equal rows have equal contents; the lowest bit says whether the key is null.
    content = F.shiftleft(F.xxhash64("text"), 1).bitwiseOR(F.col("key").isNull().cast("long"))
    dealt = rows.select(F.coalesce("key", F.lit(0)).alias("key"), content.alias("content"), "text")
    dealt = dealt.mapInArrow(_deal(plain, copies), "part long, a0 binary, a1 binary, a2 binary, a3 binary, copy int")
    table = model.table.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    scored = dealt.groupBy("part", "copy").cogroup(table.groupBy("part", "copy")).applyInArrow(
        _score_part(plain), "key long, content long, n_tokens long, n_known long, base_score double, score double, ends long"
    )
    # Every text has one end, so the ends tell how many equal rows there are.
    whole = scored.groupBy("key", "content").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score", "ends")))
    return whole.select("*", F.explode(F.sequence(F.lit(1).cast("long"), "ends")).alias("each")).select(
        F.when(F.col("content") % 2 == 0, F.col("key")).alias(key),
        (F.col("n_tokens") / F.col("ends")).cast("long").alias("n_tokens"),
        (F.col("n_known") / F.col("ends")).cast("long").alias("n_known"),
        (F.col("base_score") / F.col("ends")).alias("base_score"),
        (F.col("score") / F.col("ends") - F.log10(F.lit(model.texts + PRIOR))).alias("score"),
    )


def document_scores(spark, base_dir: str) -> DataFrame:
    """Log-probability of each text of the ``documents`` table, by a model learned on six of seven folds."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    model = learn_pairs(documents.filter(fold("doc_id", 7) != 2))
    held_out, learned = (fold("doc_id", 7) == 2).alias("held_out"), F.lit(model.tokens).cast("long").alias("train_tokens")
    return score_texts(documents, model).select("doc_id", held_out, "n_tokens", "n_known", learned, "base_score", "score")
