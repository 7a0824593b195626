"""Operators that judge, count, encode or mix single documents, against plain Python and the tokenizer libraries."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm import byte_bpe, compression_quality, language_id, mixing, quality_rules, token_counts

SCHEMA = "doc_id long, text string, source string, key string, score string"
# Made-up texts: empty, repeated, very long, with odd white space, special strings and a lone word of one letter.
ODD = [None, "", " \t\n ", "a", "a a a a a", "A  b\n\n c\t\td's 12 it's!", "x<|endoftext|> y", "x  <|endoftext|>  y", "é" * 40_000, "word " * 30_000, "ß\x1c\x85   q", "\n".join(["Same line here."] * 9)]


@pytest.fixture(scope="module")
def documents(spark):
    draw = random.Random(5)
    texts = ODD + [" ".join(draw.choice(["the", "of", "Und", "ñandú", "x1", "--", "#b$"]) for _ in range(draw.randint(1, 300))) + "." for _ in range(40)]
    rows = [(k, t, [None, "a", "b", "é"][k % 4], "clash", "clash") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[3], (None, "no key here", "a", "", "")], SCHEMA)


def by_text(documents, out):
    texts = {r.doc_id: r.text for r in documents.collect()}
    rows = out.collect()
    assert len(rows) == documents.count()
    return [(texts[r.doc_id] or "", r) for r in rows]


def test_counts_of_cleaning(documents):
    for text, r in by_text(documents, quality_rules.clean_documents(documents)):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


@pytest.mark.parametrize(
    "line, fault",
    [("A plain sentence stands here.", None), ("Contents", "punctuation"), ("WOW!! SO!! LOUD!! HERE!!", "punctuation"), ("Home | News | About | Contact | Help us.", "navigation"), ("All rights reserved.", "boilerplate"), ("Alle Rechte vorbehalten.", "boilerplate"), ("Politique de confidentialité.", "boilerplate"), ("Todos los derechos reservados.", "boilerplate")],
)
def test_line_rules(line, fault):
    assert quality_rules.line_fault(line.encode(), line.encode().split()) == fault


def test_token_counts_equal_the_library(documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    for text, r in by_text(documents, token_counts.count_tokens(documents, path)):
        tokens = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), tokens, tokens > 512)


def test_long_texts_without_spaces_are_cut_where_tokens_begin(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER)
    draw = random.Random(8)
    signs = [*"aZéß的字かカ한ก1٣²½.,;:!?()、。！？：'\n\t\r\u00a0\u3000\x1c-#|<>", "'s", "<|endoftext|>", "\n\n", " "]
    texts = ["".join(draw.choices(signs[: draw.choice([-1, None])], k=draw.randint(5_000, 9_000))) for _ in range(60)]
    assert max(map(len, token_counts.text_pieces("的字かカ。" * 10_000))) < 10
    assert all("".join(token_counts.text_pieces(t)) == t for t in texts)
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()}
    tokenizer = Tokenizer.from_file(path)
    assert got == {k: len(tokenizer.encode(t, add_special_tokens=False).ids) for k, t in enumerate(texts)}


def test_batches_follow_bytes():
    assert [(s.start, s.stop) for s in token_counts.byte_groups([3, 3, 9, 0, 1], 6)] == [(0, 2), (2, 3), (3, 5)]
    assert list(token_counts.byte_groups([], 6)) == []


def test_encoding_equals_the_library_and_decodes(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY)
    encoding = byte_bpe.load_encoding(path)
    for text, r in by_text(documents, byte_bpe.encode_documents(documents, path)):
        assert np.frombuffer(r.ids, "<u4").tolist() == encoding.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


def test_stitched_chunks_keep_the_split():
    import regex

    pattern, draw = regex.compile(byte_bpe.SPLIT_PATTERN), random.Random(1)
    for _ in range(500):
        text = "".join(draw.choice(["a", "bc", " ", "  ", "\n", "'s", "é", "1", "!", "\t", "'", " \n "]) for _ in range(draw.randint(1, 120)))
        pieces = byte_bpe.stitched_pieces(text, pattern, draw.randint(3, 20), draw.randint(2, 9))
        assert [x for p in pieces for x in pattern.findall(p)] == pattern.findall(text)


def test_mix_meets_its_targets(spark):
    draw = random.Random(2)
    # One source holds most rows; one is so small that it is taken three times.
    rows = [(k, " ".join("w" * draw.randint(1, 60)), None if k % 50 == 0 else "b" if k % 9 == 0 else "a0" if k % 400 == 1 else "c") for k in range(8000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(documents)
    got = mixed.join(documents, "doc_id").groupBy("source").agg({"taken": "sum", "target": "max", "source_size": "max"}).collect()
    assert sum(r["max(target)"] for r in got) == pytest.approx(sum(r["max(source_size)"] for r in got))
    for r in got:
        assert r["max(target)"] <= 3 * r["max(source_size)"]
        assert abs(r["sum(taken)"] - r["max(target)"]) <= 60
    assert sorted(map(tuple, mixed.collect())) == sorted(map(tuple, mixing.mix_sources(documents.repartition(7)).collect()))
    repeats = mixing.take_mix(documents).groupBy("doc_id").count()
    assert {tuple(r) for r in repeats.collect()} == {(r.doc_id, r.repeats) for r in mixed.collect() if r.repeats}


def test_mix_equals_taking_documents_in_order_of_their_hash(spark):
    draw = random.Random(5)
    sizes = {"a": [draw.randint(1, 50) for _ in range(900)], "b": [3] * 300, None: [7] * 40, "c": [0, 0], "d": [1000, 1, 1]}
    rows = [(k, "w " * n, source) for k, (source, n) in enumerate((x, n) for x, own in sizes.items() for n in own)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    place = {r.doc_id: (r.h % 2**64) >> 28 for r in table.select("doc_id", F.xxhash64("doc_id").alias("h")).collect()}
    order, weights = ["a", "b", "c", "d", None], [5, 2, 1, 5, 2]
    total = {x: sum(sizes[x]) for x in order}
    # Share what is left by weight until no source is above three times its size.
    target, open_, left = {}, dict(zip(order, weights)), sum(total.values())
    while full := [x for x in open_ if left * open_[x] / sum(open_.values()) > 3 * total[x]]:
        for x in full:
            target[x] = 3 * total[x]
        left = sum(total.values()) - sum(target.values())
        open_ = {x: w for x, w in open_.items() if x not in target}
    target |= {x: left * w / sum(open_.values()) for x, w in open_.items()}
    expected = {}
    for x in order:
        own = sorted((place[k], k, len(text) // 2) for k, text, source in rows if source == x)
        repeats = int(target[x] // total[x]) if total[x] else 0
        budget, spent = target[x] - repeats * total[x], 0
        for _, k, size in own:  # no two hashes here share their first 36 bits
            more = spent + size / 2 <= budget and repeats < 3
            spent = spent + size if more else float("inf")
            expected[k] = (repeats + more) * size
    got = mixing.mix_sources(table).collect()
    assert {r.source_size: r.target for r in got} == pytest.approx({total[x]: target[x] for x in order})
    assert {r.doc_id: r.taken for r in got} == expected


def test_later_levels_read_only_the_boundary_bucket(spark):
    sized = spark.range(50_000).select(F.lit("a").alias("source"), F.lit(1).cast("long").alias("size"), F.xxhash64("id").alias("hash"))
    state = spark.createDataFrame([("a", 77)], "of string, prefix long")
    inside = mixing._boundary(sized, state, 1).select(F.shiftrightunsigned("hash", 64 - mixing.BITS).alias("bucket")).collect()
    assert mixing._boundary(sized, state, 0).count() == 50_000
    assert 1 <= len(inside) < 40 and {r.bucket for r in inside} == {77}


def test_mix_of_odd_and_empty_tables(documents):
    assert mixing.mix_sources(documents).count() == documents.count()
    assert mixing.mix_sources(documents.limit(0)).count() == 0


def test_quality_model_separates_held_out_text(spark, sf001):
    scored = compression_quality.document_quality_scores(spark, sf001).filter("held_out").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    right = [r.quality == r.predicted for r in scored.collect()]
    assert sum(right) / len(right) > 0.9


@pytest.mark.parametrize(
    "good, bad, predicted",
    [([], [], {1}), (["A quiet line."] * 4, [], {1}), ([], ["BUY!! NOW!!"] * 4, {0}), (["same text " * 500] * 20, ["same text " * 500] * 20, {0, 1}), (["", "a"], ["b", ""], {0, 1})],
)
def test_quality_model_of_little_text(good, bad, predicted):
    scores = compression_quality.fit_quality(good, bad).scorer()([b"", b"A quiet line.", b"x" * 5000])
    assert ((0 <= scores) & (scores <= 1)).all()
    assert set((scores >= 0.5).astype(int)) <= predicted


def test_languages_of_held_out_text(spark, sf001):
    found = language_id.document_languages(spark, sf001).filter("held_out").join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    right = [r.lang == r.lang_pred for r in found.filter("lang IS NOT NULL AND text IS NOT NULL").collect()]
    assert sum(right) / len(right) > 0.97


def test_classifiers_take_odd_rows(documents):
    good, bad = ["A quiet sentence about rivers and hills. " * 40 + str(k) for k in range(60)], [f"BUY!! {k} NOW!! *** $$$ " * 60 for k in range(60)]
    scores = [r.score for r in compression_quality.score_quality(documents, compression_quality.fit_quality(good, bad)).collect()]
    assert len(scores) == documents.count() and all(0 <= s <= 1 for s in scores)
    pieces = language_id.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], language_id.VOCABULARY))
    model = language_id.fit_languages({"en": ["the house of the king"], "de": ["das haus und der hund"]}, pieces)
    for text, r in by_text(documents, language_id.identify_languages(documents, model)):
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in text)) and 0 <= r.score <= 1
    assert language_id.with_known_language(documents, model).columns == documents.columns


def plain_probability(word: bytes, chance: dict[bytes, float]) -> float:
    """Sum over all ways to split a word into pieces."""
    upto = [1.0]
    for end in range(1, len(word) + 1):
        upto.append(sum(upto[end - len(p)] * c for p, c in chance.items() if word[:end].endswith(p)))
    return upto[-1]


def test_word_scores_sum_all_segmentations():
    draw = random.Random(9)
    vocabulary = sorted({b"a", b"b", b"c", b" ", b"ab", b" ab", b"ba", b"aaaaaaaaab", b"cabcabcabcabc"})
    chance = {p: draw.uniform(0.2, 0.5) for p in vocabulary}
    pieces = language_id.hashed_pieces(set(vocabulary))
    assert pieces.longest == 13
    numbers = {p: int(pieces.find(language_id.hashed_pieces({p}).hashes)[0]) for p in vocabulary}
    table = np.zeros((len(vocabulary) + 1, 1))
    for p, k in numbers.items():
        table[k] = chance[p]
    judge = language_id._Judge(language_id.LanguageModel(["xx"], pieces, table))
    texts = ["".join(draw.choices("abc", [5, 2, 1], k=draw.choice([1, 7, 24, 25, 60, 150]))) for _ in range(200)] + ["cabcabcabcabc" * 5, "a" * 400]
    for text in texts:
        parts = language_id._parts(b" " + text.encode(), pieces)
        judge._learn(set(parts))
        got = sum(judge.scores[judge.index[p], 0] for p in parts)
        assert b"".join(parts) == b" " + text.encode() and got == pytest.approx(np.log(plain_probability(b" " + text.encode(), chance)), rel=1e-9)


def test_long_words_and_number_signs():
    pieces = language_id.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], language_id.VOCABULARY))
    model = language_id.fit_languages({"en": ["the house of the king"], "ja": ["これは長い文章です。空白はありません。"]}, pieces)
    texts = ["½ ²", "Ⅷ 12", "これは長い文章です" * 400, "x" * 30_000, "the " * 3, ""]
    found = list(language_id._Judge(model)(texts))
    assert [x for x, _ in found[:3]] == ["und", "und", "ja"] and found[4][0] == "en" and found[5] == ("und", 0.0)
    assert all(0 <= score <= 1 for _, score in found)


def test_quality_sees_whole_texts():
    # Made-up texts whose quality shows only after 50,000 characters.
    same = "plain words that say nothing about it. " * 1300
    good, bad = ([same + f"{k} {text} " * 1500 for k in range(40)] for text in ("A river runs quietly by the old mill", "BUY NOW!! click >>> here $$$ win"))
    scores = compression_quality.fit_quality(good, bad).scorer()([(same + "A river runs quietly by the old mill " * 1500).encode(), (same + "BUY NOW!! click >>> here $$$ win " * 1500).encode()])
    assert scores[0] > 0.9 and scores[1] < 0.1


def test_language_model_without_labelled_text(documents):
    pieces = language_id.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], language_id.VOCABULARY))
    found = language_id.identify_languages(documents, language_id.fit_languages({}, pieces)).collect()
    assert len(found) == documents.count() and {(r.lang_pred, r.score) for r in found} == {("und", 0.0)}


def test_texts_stay_when_no_language_is_labelled(spark):
    rows = [(1, "some words", None), (2, "12 34", None), (3, None, None), (4, "é", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_document_languages(documents, os.path.join(os.environ["TOKENIZER_DIR"], language_id.VOCABULARY))
    assert sorted(r.doc_id for r in language_id.with_known_language(documents, model).collect()) == [1, 4]
