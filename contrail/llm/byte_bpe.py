"""Byte-level BPE encoding and decoding of whole texts, long ones in overlapping chunks.

A long text is cut into chunks that overlap. Each chunk is pre-tokenised on its own; its first pre-tokens may
be wrong, because the chunk does not begin at a boundary. Where a boundary of a chunk is also one of the
chunk before it, both agree from there on. The text is stitched at such boundaries and the pieces between
them are encoded independently. Decoding joins the bytes of the tokens.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: How these vocabularies split text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a chunk, and of the first overlap with the chunk before it.
CHUNK, OVERLAP = 32_768, 256


def load_encoding(path: str):
    """The encoding of a file of ranks, without special tokens."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def boundaries(text: str, begin: int, end: int, pattern) -> list[int]:
    """Where pre-tokens begin when the text is read from ``begin``; the last one may go on past ``end``."""
    return [m.start() for m in pattern.finditer(text, begin, min(end, len(text)))]


def stitched_pieces(text: str, pattern, chunk: int = CHUNK, overlap: int = OVERLAP) -> list[str]:
    """Cut a text at true pre-token boundaries, about ``chunk`` characters apart.

    Chunks are pre-tokenised independently of each other. No cut follows white space, which is split by what
    comes after it. Where a chunk never agrees with the one before it
    (a run of letters longer than the overlap), the text is read again from the last true boundary.
    """
    starts = range(0, len(text), chunk)
    own = [boundaries(text, s, s + chunk + overlap, pattern) for s in starts]
    cuts, known, last = [0], set(own[0]), 0
    for k in range(1, len(starts)):
        if last != k - 1:
            known = set(boundaries(text, cuts[-1], starts[k] + overlap, pattern))
        at = next((p for p in own[k] if p > starts[k] and p in known and not text[p - 1].isspace()), None)
        if at is not None:
            cuts.append(at)
            known, last = set(own[k]), k
    return [text[s:e] for s, e in zip(cuts, [*cuts[1:], len(text)])]


def _encode(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        encoding, pattern = load_encoding(path), regex.compile(SPLIT_PATTERN)
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                part = batch.slice(a, 500)
                ids, decoded = [], []
                for text in part.column(1).fill_null("").to_pylist():
                    pieces = [text] if len(text) <= CHUNK + OVERLAP else stitched_pieces(text, pattern)
                    own = [encoding.encode_ordinary(p) for p in pieces]
                    ids.append(np.concatenate([np.array(x, "<u4") for x in own]).tobytes())
                    decoded.append(b"".join(map(encoding.decode_bytes, own)))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], ["key", "ids", "decoded"])

    return run


def encode_documents(documents: DataFrame, vocabulary_path: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode each whole text and decode the ids again.

    Returns (``key``, ids, decoded), one row per input row: the token ids as little-endian unsigned 32-bit
    integers, and the bytes that they decode to. A null text counts as empty and has no ids. Other columns
    are ignored. ``vocabulary_path`` must be readable by every executor.
    """
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(_encode(vocabulary_path), "key long, ids binary, decoded binary").withColumnRenamed("key", key)


def with_digests(encoded: DataFrame) -> DataFrame:
    """Add the number of tokens and digests of the ids and of the decoded bytes."""
    digests = {"n_tokens": (F.octet_length("ids") / 4).cast("long"), "ids_sha256": F.sha2("ids", 256), "decoded_sha256": F.sha2("decoded", 256)}
    return encoded.withColumns(digests)


def document_encodings(spark, base_dir: str) -> DataFrame:
    """Encodings of the ``documents`` table, with the vocabulary file in the folder TOKENIZER_DIR names."""
    encoded = encode_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return with_digests(encoded).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
