"""Token counts of documents: batches of text pieces are encoded inside Arrow functions that return only lengths.

A text may be cut before any space that a visible character follows, without changing its tokens: the
tokenizer's own pre-tokens begin there. The same holds between a letter and a punctuation mark, and before a
line break that a visible character follows, where long texts without spaces are cut. So texts are split into
short pieces, and a batch encodes each new piece once. Lengths of pieces are remembered up to a limit, which
bounds memory and affects only speed.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKENIZER = "byte_bpe_50k.json"
#: Bytes of text handled together, and bytes of pieces encoded together.
BATCH_BYTES, ENCODED_BYTES = 2_000_000, 200_000
#: How special strings begin. White space before one is a text of its own, so it stays together.
SPECIAL = "<"
#: Pieces with more characters are cut again, where that is safe.
LONG_PIECE = 4_000
#: Safe cuts within a long piece. Letters are Latin, Cyrillic, Thai, kana, Han and Hangul ones that every version of
#: Unicode in use counts as letters; marks are common ones that no special string of a vocabulary begins with.
SAFE_CUT = re.compile("(?<=[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁก-ะぁ-ゖァ-ヺ一-龥가-힣])(?=[.,;:!?()、。「」！，：；？])|(?=\n[^\\s<])")
#: Pieces whose lengths a task remembers; cleared when full.
REMEMBERED = 500_000


def text_pieces(text: str) -> list[str]:
    """Split a text at safe boundaries: each piece but the first begins with a space and a visible character."""
    parts = text.split(" ")
    pieces, held = [], parts[0]
    for part in parts[1:]:
        if part and part[0] != SPECIAL and not part[0].isspace():
            pieces.append(held)
            held = " " + part
        else:  # this space may belong to the white space around it
            held += " " + part
    pieces.append(held)
    if len(text) > LONG_PIECE and max(map(len, pieces)) > LONG_PIECE:
        return [cut for piece in pieces for cut in (SAFE_CUT.split(piece) if len(piece) > LONG_PIECE else [piece])]
    return pieces


def byte_groups(sizes: Iterable[int], limit: int) -> Iterator[slice]:
    """Consecutive groups that end as soon as they hold ``limit`` bytes."""
    begin = end = held = 0
    for end, size in enumerate(sizes, 1):
        held += size
        if held >= limit:
            yield slice(begin, end)
            begin, held = end, 0
    if end > begin:
        yield slice(begin, end)


def _count(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        lengths: dict[str, int] = {"": 0}

        def counted(texts: list[str]) -> list[int]:
            split = [text_pieces(t) for t in texts]
            new = list({p for pieces in split for p in pieces if p not in lengths})
            if len(lengths) + len(new) > REMEMBERED:
                lengths.clear()
                new = list({p for pieces in split for p in pieces})
            for group in byte_groups((len(p.encode()) for p in new), ENCODED_BYTES):
                some = new[group]
                lengths.update(zip(some, map(len, tokenizer.encode_batch_fast(some, add_special_tokens=False))))
            return [sum(map(lengths.__getitem__, pieces)) for pieces in split]

        for batch in batches:
            texts = batch.column(1).fill_null("").to_pylist()
            tokens = [n for group in byte_groups(batch.column(2).to_pylist(), BATCH_BYTES) for n in counted(texts[group])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(tokens, pa.int64())], ["key", "n_bytes", "n_tokens"])

    return run


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int = 512, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Tokens of each whole text, without added special tokens.

    Returns (``key``, n_bytes, n_tokens, over_limit), one row per input row. A null text counts as empty,
    with no tokens. Special strings inside a text are single tokens, the library's default. Other columns
    are ignored. ``tokenizer_path`` must be readable by every executor.
    """
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    out = rows.mapInArrow(_count(tokenizer_path), "key long, n_bytes long, n_tokens long")
    return out.select(F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark, base_dir: str) -> DataFrame:
    """Token counts of the ``documents`` table, with the vocabulary file in the folder TOKENIZER_DIR names."""
    return count_tokens(spark.read.parquet(f"{base_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
