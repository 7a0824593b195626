"""Approximate nearest neighbours by cosine, with cross-polytope hashing and exact reranking.

A table rotates unit vectors at random and assigns each to the nearest signed axis. The rotation is three
rounds of random signs and a fast Hadamard transform. The more vectors there are, the more such hashes a table
joins, so that a query is compared with an ever smaller share of them. A query looks into its nearest few
buckets in every table, and everything found there is compared exactly. A query that finds too few vectors
there is compared with all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.tables import Stored

#: Tables, and buckets that a query visits in each. On vectors without structure, where neighbours are
#: hardest to find, these reach a recall of over 0.95; clustered vectors need fewer.
TABLES, PROBES = 14, 8
#: How many times more buckets a query visits for each further hash of a table.
FURTHER = 12
#: Vectors that a bucket should hold on average before tables join another hash: below that, comparing fewer
#: vectors saves nothing.
FILLED = 16
#: Nearest axes of one rotation that joined codes are made of.
AXES = 24
#: Vectors and queries that one task compares at a time.
BLOCK = 5000
SEED = 20240229


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    step = 1
    while step < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], axis=2).reshape(len(x), -1)
        step *= 2
    return x / np.sqrt(x.shape[1])


def signed_axes(vectors: np.ndarray, rotation: int) -> np.ndarray:
    """How far each vector points along each signed axis after a random rotation."""
    width = 1 << (vectors.shape[1] - 1).bit_length()
    signs = np.random.default_rng([SEED, rotation]).choice([-1.0, 1.0], (3, width))
    turned = np.pad(vectors, [(0, 0), (0, width - vectors.shape[1])])
    for row in signs:
        turned = _hadamard(turned * row)
    return np.concatenate([turned, -turned], axis=1)


def nearest_codes(vectors: np.ndarray, table: int, hashes: int, count: int) -> np.ndarray:
    """The ``count`` nearest codes of each unit vector in a table, nearest first.

    A code joins one signed axis of each of the table's rotations, as digits; the axes' lengths add up to
    its nearness.
    """
    codes, near = np.zeros((len(vectors), 1), np.int64), np.zeros((len(vectors), 1))
    for k in range(hashes):
        along = signed_axes(vectors, table * hashes + k)
        if count == 1:
            codes = codes * along.shape[1] + along.argmax(axis=1)[:, None]
            continue
        axes = np.argsort(-along, axis=1, kind="stable")[:, : max(AXES, count if hashes == 1 else 0)]
        total = (near[:, :, None] + np.take_along_axis(along, axes, 1)[:, None, :]).reshape(len(vectors), -1)
        joined = (codes[:, :, None] * along.shape[1] + axes[:, None, :]).reshape(len(vectors), -1)
        best = np.argsort(-total, axis=1, kind="stable")[:, :count]
        codes, near = np.take_along_axis(joined, best, 1), np.take_along_axis(total, best, 1)
    return codes


def hash_count(rows: int, width: int) -> int:
    """Hashes to join in each table, so that a bucket holds ``FILLED`` vectors or more on average."""
    axes = 2 << (width - 1).bit_length()
    return max(1, int(log(max(rows / FILLED, 1)) / log(axes) + 1e-9))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten()).astype(np.float64).reshape(-1, width)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _buckets(width: int, tables: int, hashes: int, probes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A copy of each vector for every first axis that it is stored under, or looks into, with the rest of its codes there."""
    rest = (2 << (width - 1).bit_length()) ** (hashes - 1)
    rows = max(1, 10_000 // probes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(a, rows) for batch in batches for a in range(0, batch.num_rows, rows)):
            unit = _unit(_matrix(part.column(1), width))
            for table in range(tables):
                codes = np.sort(nearest_codes(unit, table, hashes, probes), axis=1)
                row, first = np.repeat(np.arange(len(codes)), codes.shape[1]), codes.ravel() // rest
                begin = np.flatnonzero(np.diff(row, prepend=-1) | np.diff(first, prepend=-1))
                lists = pa.ListArray.from_arrays(np.append(begin, len(row)).astype(np.int32), pa.array(codes.ravel() % rest))
                copies = part if codes.shape[1] == 1 else part.take(pa.array(row[begin]))
                yield pa.RecordBatch.from_arrays([pa.array(first[begin] + (table << 20)), lists, *copies.columns], ["bucket", "codes", "id", "vector"])

    return run


def _bucket_sizes(*settings: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How many copies ``_buckets`` makes for each bucket, batch by batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for copies in _buckets(*settings)(batches):
            bucket, size = np.unique(np.asarray(copies.column(0)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(size)], ["bucket", "size"])

    return run


def _compare(width: int, nearest: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The nearest vectors of a block for each query, among those stored under a code that it looks into."""

    def run(queries: pa.Table, stored: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(queries) and len(stored):
            asked, ids = (np.asarray(t["id"].combine_chunks()) for t in (queries, stored))
            a, b = (_matrix(t["vector"].combine_chunks(), width) for t in (queries, stored))
            ua, ub = _unit(a), _unit(b)
            codes = queries["codes"].combine_chunks()
            looked, looking = np.asarray(codes.flatten()), np.asarray(codes.value_parent_indices())
            order = np.argsort(looked, kind="stable")
            looked, looking = looked[order], looking[order]
            code = np.asarray(stored["codes"].combine_chunks().flatten())
            order = np.argsort(code, kind="stable")
            values, begin = np.unique(code[order], return_index=True)
            spans = zip(np.split(order, begin[1:]), np.searchsorted(looked, values), np.searchsorted(looked, values, "right"))
            for own, low, high in spans:
                for s in range(low, high, 256):
                    q = looking[s : min(s + 256, high)]
                    score = ua[q] @ ub[own].T
                    score[asked[q, None] == ids[own]] = -np.inf
                    # Everything within rounding of the last place is scored again, so ties are decided by id.
                    last = np.partition(score, -min(nearest, len(own)), axis=1)[:, -min(nearest, len(own))]
                    x, y = np.nonzero((score >= last[:, None] - 1e-9) & (score > -np.inf))
                    found.append((q[x], own[y], cosine(a[q[x]], b[own[y]])))
            q, v, score = map(np.concatenate, zip(*found))
            order = np.lexsort((ids[v], -score, q))
            q, v, score = q[order], v[order], score[order]
            place = np.arange(len(q)) - np.searchsorted(q, q)
            found = [tuple(column[place < nearest] for column in (asked[q], ids[v], score))]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    return run


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of paired rows in double precision; equal pairs give equal results wherever they stand."""
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = 5, key: str = "vec_id", vector: str = "embedding", tables: int = TABLES, probes: int = PROBES, hashes: int | None = None) -> DataFrame:
    """The ``nearest`` vectors of each query by cosine: (query_id, rank, vec_id, score), rank from 1.

    Both inputs have columns ``key`` and ``vector``. A query's own key is never among its results. Ties go
    to the smaller key. Null or zero vectors, those with null or non-finite components, those of another
    length than most, and rows with a null key take no part. Repeated rows count once. Other columns are
    ignored.

    Of equal vectors only the first few by key can be among the nearest, so just these are stored. Tables
    join ``hashes`` hashes, by default a number that grows with the rows; with each one more, a query visits
    ``FURTHER`` times as many buckets. Large buckets are compared in blocks. Queries whose buckets hold fewer than
    ``nearest`` others are compared with every stored vector, so a query gets fewer only if there are no more.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    valid = lambda df: df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).filter(F.col("id").isNotNull() & F.col("vector").isNotNull()).filter(finite)
    stored, asked = valid(vectors), valid(queries)
    common = stored.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width, rows = common["width"], common["count"]
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    stored = stored.filter(F.size("vector") == width).dropDuplicates(["id", "vector"]).withColumn("place", place).filter(F.col("place") <= nearest + 1).drop("place")
    asked = asked.filter(F.size("vector") == width).dropDuplicates(["id", "vector"])
    schema = f"bucket long, codes array<long>, id long, vector {stored.schema['vector'].dataType.simpleString()}"
    hashes = hashes or hash_count(rows, width)
    visited = probes * FURTHER ** (hashes - 1)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    # Every block of a bucket's vectors meets every block of the queries that look into it.
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)) + 1
    each = lambda n: F.explode(F.sequence(F.lit(1).cast("long"), F.col(n)))
    columns = ["bucket", "codes", "id", "vector"]

    def best(asked: DataFrame, stored: DataFrame) -> DataFrame:
        """``across`` and ``down`` are the numbers of blocks of a bucket's vectors and queries."""
        stored = stored.select(*columns, own("across").alias("column"), each("down").alias("row"))
        asked = asked.select(*columns, each("across").alias("column"), own("down").alias("row"))
        block = ["bucket", "column", "row"]
        found = asked.groupBy(*block).cogroup(stored.groupBy(*block)).applyInArrow(_compare(width, nearest), "query_id long, vec_id long, score double")
        ranked = found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", rank).filter(F.col("rank") <= nearest)
        return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")

    # At most one row for each signed axis of each table.
    sizes = lambda df, visited, name: df.mapInArrow(_bucket_sizes(width, tables, hashes, visited), "bucket long, size long").groupBy("bucket").agg(F.ceil(F.sum("size") / BLOCK).alias(name))
    blocks = F.broadcast(sizes(stored, 1, "across").join(sizes(asked, visited, "down"), "bucket"))
    copies = lambda df, visited: df.mapInArrow(_buckets(width, tables, hashes, visited), schema).join(blocks, "bucket")
    near = best(copies(asked, visited), copies(stored, 1))
    near = Stored(near, "nearest_in_buckets").df
    full = near.filter(F.col("rank") == nearest).select("query_id")
    few = asked.join(full, asked["id"] == full["query_id"], "left_anti")
    count = few.count()
    if not count:
        return near
    sizes = [F.lit(ceil(n / BLOCK)).cast("long").alias(name) for n, name in ((rows, "across"), (count, "down"))]
    together = lambda df: df.select(F.lit(0).cast("long").alias("bucket"), F.array(F.lit(0).cast("long")).alias("codes"), "id", "vector", *sizes)
    return near.join(full, "query_id", "left_semi").select(*near.columns).union(best(together(few), together(stored)))


def embedding_neighbours(spark, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector of the ``embeddings`` table."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.filter(F.col("vec_id") % 50 == 0))
