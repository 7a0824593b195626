"""Jaccard similarity self-join of documents on word shingles, as groups of linked documents.

The join is size-aware. A document's set holds the hashes of its distinct word shingles.

* Light (small) sets enumerate their subsets of every size that a match can have in common. Two small sets
  match if and only if they meet on a subset that is large enough, so no comparison follows.
* Heavy (large) sets go through inverted lists. Every set lists itself under its rarest shingles, as many as
  guarantee that two matching sets share a list. Sets that meet in a list and differ little in size are
  compared exactly.
* The boundary between the two comes from the number of rows that either way would make for each set size.

Two exact reductions come first. Documents with equal sets count as one. And a set of which more than
``1 - threshold`` occurs nowhere else cannot match anything, so most documents leave after one count of
shingle hashes, packed in blocks of bytes.

Results need links, not pairs: inside a group of near copies a search from each found member looks only at
members of its lists not yet found, so a group of n copies costs about n comparisons and never emits n * n pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.components import connected_components
from contrail.llm.tables import Stored, group_count
from contrail.llm.text_arrays import mix, shingle_sets

#: Text bytes whose shingle hashes meet in one group; about 2.5 million hashes of 4 bytes.
GROUP_BYTES = 32 << 20
#: Shingle hashes of one block of a large cluster or list; a task holds two blocks.
BLOCK_SHINGLES = 1_000_000
#: A set is common if over one in so many documents has it, so there are fewer common sets than this.
COMMON = 1000
#: Sets that are packed into one row while their shingles are counted.
PACKED_SETS = 1000
#: Set sizes that may be light. Beyond it enumeration costs more than lists at any input.
LIGHT_LIMIT = 24

FACTS = (
    "id long, n int, sig_a long, sig_b long, counted int, shared int, "
    "part int, block long, ids binary, lengths binary, codes binary, known binary"
)


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _signature(own: np.ndarray) -> tuple[int, int]:
    """128 bits that stand for a whole set."""
    if not len(own):
        return 0, 0
    two = np.array([own.sum(dtype=np.uint64), mix(own ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)])
    return tuple(_signed(two).tolist())


def _fact_batches(ids: np.ndarray, sets: list[np.ndarray], parts: int, below: int) -> Iterator[pa.RecordBatch]:
    """One row per set, and one row per group holding the batch's shingle codes of that group.

    Only hashes under ``below`` are counted. A code found twice in the batch is known to be shared: its
    documents are credited here, and a single copy travels for the others to see. So a shingle of very
    many documents makes one entry per batch, not one per document.
    """
    schema = pa.schema(
        [("id", pa.int64()), ("n", pa.int32()), ("sig_a", pa.int64()), ("sig_b", pa.int64()), ("counted", pa.int32()), ("shared", pa.int32()), ("part", pa.int32()), ("block", pa.int64())]
        + [(k, pa.binary()) for k in ("ids", "lengths", "codes", "known")]
    )
    low = [s[: np.searchsorted(s, np.uint64(below))] if below else s for s in sets]
    counted = np.array([len(s) for s in low], np.int64)
    codes = np.concatenate([*low, np.zeros(0, np.uint64)])
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), counted)
    del low
    part = (mix(codes) >> np.uint64(33)).astype(np.int64) % parts
    short = codes.astype(np.uint32)
    del codes
    order = np.argsort((part.astype(np.uint64) << np.uint64(32)) | short)
    part, short, owner = part[order], short[order], owner[order]
    same = np.zeros(len(short) + 1, bool)
    same[1:-1] = (short[1:] == short[:-1]) & (part[1:] == part[:-1])
    twice = same[1:] | same[:-1]
    shared = np.bincount(owner[twice], minlength=len(sets)).astype(np.int32)
    signatures = [_signature(s) for s in sets]
    sizes = np.array([len(s) for s in sets], np.int32)
    none = lambda n, kind: pa.nulls(n, kind)
    columns = [pa.array(ids), pa.array(sizes), *(pa.array([s[k] for s in signatures], pa.int64()) for k in (0, 1)), pa.array(counted.astype(np.int32)), pa.array(shared)]
    yield pa.RecordBatch.from_arrays([*columns, none(len(ids), pa.int32()), none(len(ids), pa.int64()), *[none(len(ids), pa.binary())] * 4], schema=schema)
    edges = np.searchsorted(part, np.arange(parts + 1))
    for p in range(parts):
        s, e = edges[p], edges[p + 1]
        if s == e:
            continue
        once = ~twice[s:e]
        who, what = owner[s:e][once], short[s:e][once]
        by_owner = np.argsort(who, kind="stable")
        present, lengths = np.unique(who, return_counts=True)
        known = short[s:e][twice[s:e] & ~same[s:e]]
        blobs = (ids[present], lengths.astype(np.int32), what[by_owner], known)
        yield pa.RecordBatch.from_arrays(
            [*(none(1, f.type) for f in list(schema)[:6]), pa.array([p], pa.int32()), pa.array([int(ids[0])]), *(pa.array([x.tobytes()], pa.binary()) for x in blobs)],
            schema=schema,
        )


def _shared_in_group(table: pa.Table) -> pa.Table:
    """Per batch and document, how many of the group's codes that only this document of its batch had occur elsewhere."""
    read = lambda name, kind: [np.frombuffer(x.as_buffer(), kind) for x in table[name]]
    ids, lengths, codes = (read(*x) for x in (("ids", np.int64), ("lengths", np.int32), ("codes", np.uint32)))
    ordered = np.sort(np.concatenate(codes))
    again = np.union1d(ordered[1:][ordered[1:] == ordered[:-1]], np.concatenate(read("known", np.uint32)))
    who, found = [], []
    for own, length, code in zip(ids, lengths, codes):
        hit = again[np.minimum(np.searchsorted(again, code), len(again) - 1)] == code if len(again) else np.zeros(len(code), bool)
        number = np.bincount(np.repeat(np.arange(len(own)), length)[hit], minlength=len(own)).astype(np.int32)
        who.append(own[number > 0].tobytes())
        found.append(number[number > 0].tobytes())
    return pa.table({"block": table["block"], "ids": pa.array(who, pa.binary()), "found": pa.array(found, pa.binary())})


def _found_in_block(table: pa.Table) -> pa.Table:
    """What all groups found for the documents of a batch, one row per document."""
    ids, found = (np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table[name]]) for name, kind in (("ids", np.int64), ("found", np.int32)))
    who, place = np.unique(ids, return_inverse=True)
    return pa.table({"id": who, "found": np.bincount(place, found, len(who)).astype(np.int32)})


def _matchable(facts: DataFrame, percent: int) -> DataFrame:
    """Sets of which enough shingles occur in other sets for a match to be possible."""
    found = facts.filter("part IS NOT NULL").groupBy("part").applyInArrow(_shared_in_group, "block long, ids binary, found binary")
    found = found.groupBy("block").applyInArrow(_found_in_block, "id long, found int")
    found = found.groupBy("id").agg(F.sum("found").alias("found"))
    sets = facts.filter("part IS NULL AND n > 0 AND id IS NOT NULL").select("id", "n", "sig_a", "sig_b", "counted", "shared")
    alone = F.col("counted") - F.col("shared") - F.coalesce("found", F.lit(0))
    return sets.join(found, "id", "left").filter(alone * 100 <= F.col("n") * (100 - percent)).select("id", "n", "sig_a", "sig_b")


def _text_facts(size: int, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 4096):
                part = batch.slice(a, 4096)
                ids = np.asarray(part.column(0).fill_null(0), np.int64)
                for out in _fact_batches(ids, list(shingle_sets(part.column(1), size)), parts, 1 << 63):
                    if part.column(0).null_count and out.column(6).null_count:
                        out = out.set_column(0, "id", part.column(0))
                    yield out

    return run


def _set_rows(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The sets themselves, for the documents that stand for all with an equal set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, a, b = (batch.column(k).to_pylist() for k in (0, 2, 3))
            keep, sets = [], []
            for k, own in enumerate(shingle_sets(batch.column(1), size)):
                if _signature(own) == (a[k], b[k]):  # a repeated id may come with other texts
                    keep.append(ids[k])
                    sets.append(own.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(keep, pa.int64()), pa.array([len(s) // 8 for s in sets], pa.int32()), pa.array(sets, pa.binary())], ["id", "n", "shingles"])

    return run


def _stored_set_facts(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 4096):
                part = batch.slice(a, 4096)
                yield from _fact_batches(np.asarray(part.column(0), np.int64), [np.frombuffer(x.as_buffer(), np.uint64) for x in part.column(1)], parts, 0)

    return run


def light_boundary(sizes: dict[int, int], percent: int) -> int:
    """The largest set size that enumerates subsets, chosen by cost from the number of sets of each size.

    Enumeration makes one row per subset. Lists make one row per listed shingle and one comparison per
    set, counted as the set's size. Sizes up to the boundary together must cost no more than their lists.
    """
    best, light, heavy = 0, 0, 0
    for n in range(1, LIGHT_LIMIT + 1):
        loss = (100 - percent) * n // 100
        light += sizes.get(n, 0) * sum(comb(n, k) for k in range(loss + 1))
        heavy += sizes.get(n, 0) * (loss + 1 + n)
        if light <= heavy:
            best = n
    return best


def _subset_rows(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every subset that a match could have in common, as (key, size of the subset)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 1024):
                out: list[tuple[int, int, int, int]] = []
                for i, n, raw in zip(*(c.to_pylist() for c in batch.slice(a, 1024).columns)):
                    own = mix(np.frombuffer(raw, np.uint64) + np.uint64(1)).tolist()
                    total = sum(own)
                    for lost in range((100 - percent) * n // 100 + 1):
                        for gone in combinations(own, lost):
                            key = (total - sum(gone)) & ((1 << 64) - 1)
                            out.append((key - (1 << 64) if key >> 63 else key, n - lost, i, n))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int32()))], ["key", "common", "id", "n"])

    return run


def _light_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links between small sets: those that meet on a subset which is large enough for their sizes.

    Under one subset the smallest set stands for all: if another set is too large to match it, that set is
    too large to match anything else there.
    """
    rows = sets.mapInArrow(_subset_rows(percent), "key long, common int, id long, n int")
    first = rows.groupBy("key", "common").agg(F.min(F.struct("n", "id")).alias("first"), F.count("*").alias("members")).filter("members > 1")
    fits = (100 + percent) * F.col("common") >= percent * (F.col("n") + F.col("first.n"))
    return rows.join(first, ["key", "common"]).filter(fits & (F.col("id") != F.col("first.id"))).select(F.col("id").alias("a"), F.col("first.id").alias("b"))


def _packed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Many sets in one row: ids, sizes and shingles; the first id names the row."""
    for batch in batches:
        for a in range(0, batch.num_rows, PACKED_SETS):
            ids = np.asarray(batch.column(0), np.int64)[a : a + PACKED_SETS]
            sets = [x.as_buffer() for x in batch.column(1)[a : a + PACKED_SETS]]
            sizes = np.array([len(x) // 8 for x in sets])
            yield pa.RecordBatch.from_arrays([pa.array(ids[:1]), *(pa.array([x], pa.binary()) for x in (ids.tobytes(), sizes.tobytes(), b"".join(sets)))], ["block", "ids", "sizes", "shingles"])


def _to_count(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row's distinct shingles and their numbers, cut into ``parts`` ranges of values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, raw in zip(batch.column(0).to_pylist(), batch.column(1)):
                codes, number = np.unique(np.frombuffer(raw.as_buffer(), np.uint64), return_counts=True)
                cuts = np.searchsorted(codes, np.array([(k << 64) // parts for k in range(1, parts)], np.uint64)).tolist()
                spans = list(zip([0, *cuts], [*cuts, len(codes)]))
                blobs = ([x[s:e].tobytes() for s, e in spans] for x in (codes, number))
                yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), pa.array([block] * parts, pa.int64()), *(pa.array(x, pa.binary()) for x in blobs)], ["part", "block", "codes", "number"])

    return run


def _counted(table: pa.Table) -> pa.Table:
    """For each row of a range, in how many sets of all rows its shingles are."""
    codes = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["codes"]]
    number = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in table["number"]])
    place = np.unique(np.concatenate(codes), return_inverse=True)[1]
    total = np.bincount(place, number).astype(np.int64)[place] if len(place) else number
    ends = np.cumsum([len(c) for c in codes])
    return pa.table({"part": table["part"], "block": table["block"], "number": pa.array([total[e - len(c) : e].tobytes() for c, e in zip(codes, ends)], pa.binary())})


def _listed(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The shingles under which each set is listed: its rarest ones. Those of a single set list nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, sizes, raw, ranges in zip(*(c.to_pylist() for c in batch.columns)):
                codes, place = np.unique(np.frombuffer(raw, np.uint64), return_inverse=True)
                total = np.concatenate([np.frombuffer(r["number"], np.int64) for r in sorted(ranges, key=lambda r: r["part"])])[place]
                sizes = np.frombuffer(sizes, np.int64)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                order = np.lexsort((place, total, owner))
                nth = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                first = order[nth <= np.repeat((100 - percent) * sizes // 100, sizes)]
                first = first[total[first] > 1]
                yield pa.RecordBatch.from_arrays([pa.array(_signed(codes[place[first]])), pa.array(np.frombuffer(ids, np.int64)[owner[first]]), pa.array(sizes[owner[first]])], ["key", "id", "n"])

    return run


def _rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """(key, id, n): as many of each set's rarest shingles as a match must share one of, and the set's size."""
    packed = sets.select("id", "shingles").mapInArrow(_packed_sets, "block long, ids binary, sizes binary, shingles binary")
    packed = Stored(packed, "packed_sets").df
    parts = group_count(packed, "shingles", GROUP_BYTES)
    counts = packed.select("block", "shingles").mapInArrow(_to_count(parts), "part int, block long, codes binary, number binary")
    counts = counts.groupBy("part").applyInArrow(_counted, "part int, block long, number binary")
    ranges = counts.groupBy("block").agg(F.collect_list(F.struct("part", "number")).alias("ranges"))
    return packed.join(ranges, "block").select("ids", "sizes", "shingles", "ranges").mapInArrow(_listed(percent), "key long, id long, n long")


def _ranges(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after another."""
    return np.repeat(begin - np.cumsum(length) + length, length) + np.arange(length.sum())


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the smallest index of a set reachable by links.

    Shingles that are in exactly the same sets, such as those of a shared paragraph, act as one with their
    number as its weight. Every set is in the lists of its rarest shingles, so many that two matching sets meet
    in ``needed`` of them. A search from each found set scans its lists, which lose the sets that are found, and
    compares it with those that it meets often enough.
    """
    root = np.full(len(sets), -1)
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values)
    values = values[order]
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order]
    del order
    begin = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[: len(values)])
    holders = np.diff(begin, append=len(values))
    # Equal sums of their sets' codes stand for equal members.
    members = np.add.reduceat(mix(owner.astype(np.uint64) + np.uint64(1)), begin)
    del values
    first, weight = np.unique(members, return_index=True, return_counts=True)[1:]
    several = holders[first] > 1
    first, weight = first[several], weight[several]
    order = np.argsort(holders[first], kind="stable")
    first, weight = first[order], weight[order]
    # One entry for each set of each kind of shingle, the rarest kind first; then the same by set.
    entry = owner[_ranges(begin[first], holders[first])]
    kind = np.repeat(np.arange(len(first)), holders[first])
    order = np.argsort(entry, kind="stable")
    entry, kind = entry[order], kind[order]
    number = np.bincount(entry, minlength=len(sets))
    start = np.cumsum(number) - number
    sums = np.concatenate([[0], np.cumsum(weight[kind])])
    alone = sizes - (sums[start + number] - sums[start])
    # A match misses at most so many shingles; the rarest ``needed`` common ones have no more others before them.
    needed = percent * sizes // 400 + 1
    listed = (alone - sums[start])[entry] + sums[:-1] < ((100 - percent) * sizes // 100 + needed)[entry]
    lists = np.split(entry[listed][np.argsort(kind[listed], kind="stable")], np.cumsum(np.bincount(kind[listed], minlength=len(first)))[:-1])
    own = np.bincount(entry[listed], minlength=len(sets))
    marked = np.zeros(len(first), np.int64)
    for seed in range(len(sets)):
        if root[seed] >= 0:
            continue
        queue = [seed]
        root[seed] = seed
        while queue:
            now = queue.pop()
            mine = kind[start[now] : start[now] + own[now]]
            for k in mine.tolist():
                if len(lists[k]):
                    lists[k] = lists[k][root[lists[k]] < 0]
            scanned = [lists[k] for k in mine]
            met = np.bincount(np.concatenate([np.zeros(0, int), *scanned]), np.repeat(weight[mine], [len(x) for x in scanned]))
            near = np.flatnonzero(met)
            near = near[met[near] >= np.minimum(needed[near], needed[now])]
            near = near[(100 * sizes[near] >= percent * sizes[now]) & (percent * sizes[near] <= 100 * sizes[now])]
            if not len(near):
                continue
            mine = kind[start[now] : start[now] + number[now]]
            marked[mine] = weight[mine]
            common = np.add.reduceat(marked[kind[_ranges(start[near], number[near])]], np.cumsum(number[near]) - number[near])
            marked[mine] = 0
            found = near[(100 + percent) * common >= percent * (sizes[near] + sizes[now])]
            root[found] = seed
            queue += found.tolist()
    return root


def _compare(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links within a group of sets."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids = np.asarray(table["id"].combine_chunks())
        root = linked_sets([np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]], percent)
        linked = np.flatnonzero(root != np.arange(len(ids)))
        return pa.table({"a": pa.array(ids[linked], pa.int64()), "b": pa.array(ids[root[linked]], pa.int64())})

    return run


def _shared_lists(rows: DataFrame) -> DataFrame:
    """(key, id, n, first): the lists of two or more sets, each with its smallest id. Of lists with equal members one stays."""
    code = F.xxhash64("id")
    halves = F.sum(code.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"), F.sum(F.shiftrightunsigned(code, 32)).alias("high")
    lists = rows.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"), *halves).filter("first < last")
    return rows.join(lists.groupBy("first", "last", "low", "high").agg(F.min("key").alias("key")).select("key", "first"), "key")


def _heavy_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links found through inverted lists.

    Sets connected through lists form a cluster, and small clusters are compared as a whole. A cluster beyond
    ``BLOCK_SHINGLES`` is compared list by list, or in pairs of blocks if that copies fewer shingles. So a set
    is copied at most once for each of its lists, however large the cluster. A single list beyond that size
    is split into blocks as well, which bounds a task's memory.
    """
    rows = Stored(_rarest_shingles(sets, percent), "listed_shingles")
    lists = Stored(_shared_lists(rows.df), "shared_lists")
    rows.drop()
    clusters = connected_components(lists.df.filter("id != first").select("id", "first").distinct(), "shingle_clusters")
    # A cluster's smallest member has no row of its own there.
    of = clusters.df.union(clusters.df.select("component", "component").distinct()).toDF("id", "cluster")
    copied = lists.df.groupBy("id", "n").agg(F.count("*").alias("lists")).join(of, "id")
    blocks = F.ceil(F.sum("n") / BLOCK_SHINGLES)
    by_list = copied.groupBy("cluster").agg((F.sum(F.col("n") * F.col("lists")) < F.sum("n") * (blocks - 1)).alias("by_list"))
    placed = copied.join(by_list, "cluster")
    whole = placed.filter("NOT by_list").select("id", "n", F.lit(False).alias("listed"), F.col("cluster").alias("unit"))
    single = lists.df.join(placed.filter("by_list").select("id").distinct(), "id").select("id", "n", F.lit(True), "key")
    units = Stored(whole.union(single), "compared_units")
    lists.drop()
    clusters.drop()
    # Small units share groups; a pair of blocks has its own.
    shared = ceil((units.df.agg(F.sum("n")).first()[0] or 0) / BLOCK_SHINGLES)
    shared = max(shared, int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    members = units.df.join(units.df.groupBy("listed", "unit").agg(blocks.cast("int").alias("blocks")), ["listed", "unit"])
    members = members.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    other = F.explode(F.expr("CASE WHEN blocks = 1 THEN array(0) ELSE filter(sequence(0, blocks - 1), x -> x != block) END"))
    members = members.select("*", other.alias("other"))
    pair = F.xxhash64("listed", "unit", F.least("block", "other"), F.greatest("block", "other"))
    group = F.when(F.col("blocks") > 1, pair).otherwise(F.pmod(F.xxhash64("listed", "unit"), F.lit(shared)))
    members = members.select(group.alias("part"), "id").distinct()
    return members.join(sets.select("id", "shingles"), "id").groupBy("part").applyInArrow(_compare(percent), "a long, b long")


def similar_documents(documents: DataFrame, text: str = "text", key: str = "doc_id", size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns (``key``, n_shingles, component_id), one row per input row: the size of the document's set and
    the smallest key reachable from it by links. A document with fewer than ``size`` words has its word
    sequence as the only shingle; one without words, or with a null text, has none and is linked with
    nothing. Rows with equal keys are one document if their texts are equal, else each is compared. A row
    with a null key links nothing and has a null component. Other columns are ignored.
    """
    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    parts = group_count(rows, "text", GROUP_BYTES)
    facts = Stored(rows.mapInArrow(_text_facts(size, parts), FACTS), "shingle_facts")
    equal = _matchable(facts.df, percent).groupBy("n", "sig_a", "sig_b").agg(F.min("id").alias("id"))
    sets = rows.join(equal, "id").select("id", "text", "sig_a", "sig_b").mapInArrow(_set_rows(size), "id long, n int, shingles binary").dropDuplicates(["id", "shingles"])
    sets = Stored(sets, "shingle_sets")
    again = Stored(sets.df.select("id", "shingles").mapInArrow(_stored_set_facts(parts), FACTS), "set_facts")
    left = Stored(sets.df.join(_matchable(again.df, percent).select("id").distinct(), "id", "left_semi"), "matchable_sets")
    sets.drop()
    again.drop()
    sizes = {r.n: r["count"] for r in left.df.filter(F.col("n") <= LIGHT_LIMIT).groupBy("n").count().collect()}
    light = light_boundary(sizes, percent)
    # A set just under the boundary can match one above it, so it is listed as well.
    heavy = left.df.filter(F.col("n") * 100 >= (light + 1) * percent)
    links = _light_links(left.df.filter(F.col("n") <= light), percent).union(_heavy_links(heavy, percent))
    groups = connected_components(links, "similar_documents")
    left.drop()
    # Every document takes the group of the one that stands for its set.
    own_set = ["n", "sig_a", "sig_b"]
    every = facts.df.filter("part IS NULL").select("id", *own_set)
    stands = every.filter("n > 0").groupBy(*own_set).agg(F.min("id").alias("first"), F.count("*").alias("members"))
    stands = stands.join(groups.df.withColumnRenamed("node", "first"), "first", "left").filter("members > 1 OR component IS NOT NULL")
    stands = Stored(stands, "set_groups").df
    # Fewer than COMMON sets can hold so many documents each; they are broadcast, so their copies need not meet.
    is_common = F.col("members") * COMMON > every.count()
    common, others = F.broadcast(stands.filter(is_common)), stands.filter(~is_common)
    rest = every.filter("n > 0").join(common, own_set, "left_anti").join(others, own_set, "left")
    alone = every.filter("n = 0").select("*", *(F.lit(None).cast("long").alias(c) for c in ("first", "component")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id"))
    columns = [F.col("id").alias(key), F.col("n").cast("long").alias("n_shingles"), component.alias("component_id")]
    return every.join(common, own_set).select(*columns).union(rest.select(*columns)).union(alone.select(*columns))


def near_duplicate_groups(spark, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents of the ``documents`` table (five-word shingles, similarity 0.8)."""
    return similar_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))
