"""The stages of the corpus pipeline on small made-up documents with repeated ids and clashing columns."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

EXTRA = ("kept", "n_bytes", "n_removed", "n_spans", "hash", "id", "size")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in EXTRA)


def text(seed: int, count: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    w, v = text(1), text(2)
    rows = [(1, w), (5, w), (5, v), (7, v + " more"), (7, v + " more"), (8, text(3)), (9, None), (10, ""), (11, "½ 12 --"), (12, text(4) + " " + text(3, 40)), (13, "short one")]
    rows = [(i, t, "en" if i % 2 else None, "web" if i < 9 else None, len(t or ""), *EXTRA) for i, t in rows]
    return spark.createDataFrame(rows, SCHEMA)


def test_only_texts_without_a_letter_go(spark, docs):
    left = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 5, 5, 7, 7, 8, 12, 13]


def test_one_document_of_each_group_stays(spark, docs):
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    got = sorted((r.doc_id, r.text or "") for r in left.collect())
    # The text that two ids share stays under the smaller one; the other text of id 5 stays as well.
    assert got == sorted([(1, text(1)), (5, text(2)), (8, text(3)), (9, ""), (10, ""), (11, "½ 12 --"), (12, text(4) + " " + text(3, 40)), (13, "short one")])


def test_columns_pass_the_removal_of_passages(spark, docs):
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert cut.columns == docs.columns
    rows = cut.collect()
    assert len(rows) == docs.count() and {tuple(r[c] for c in EXTRA) for r in rows} == {EXTRA}
    assert all(r.n_chars == len(r.text) for r in rows)
    (shared,) = (r.text for r in rows if r.doc_id == 12)
    assert shared.strip() == text(4)


def test_mix_and_encoding(spark, docs):
    mixed = corpus_pipeline.mix_by_source(spark, docs, "")
    assert mixed.columns == docs.columns and mixed.count() > 0
    encoded = corpus_pipeline.encode_texts(spark, docs, "").collect()
    assert len(encoded) == docs.count() and all(4 * r.n_tokens == len(r.ids) for r in encoded)


@pytest.mark.parametrize("empty", [True, False])
def test_run(spark, docs, scratch, empty):
    (docs.limit(0) if empty else docs).write.parquet(f"{scratch}/documents.parquet")
    encoded = corpus_pipeline.run(spark, scratch)
    assert encoded.columns == ["doc_id", "n_tokens", "ids", "ids_sha256", "decoded_sha256"]
    assert (encoded.count() == 0) == empty
