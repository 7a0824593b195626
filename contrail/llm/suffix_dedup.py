"""Removal of passages that repeat across documents, by sorting the suffixes that can repeat.

A byte is removed if it lies in a string of ``length`` bytes that also starts in a document with a smaller
key. Three steps find these strings without sorting every suffix of the corpus:

1. Each window of ``length`` bytes names an anchor: the short substring with the least hash inside it. Equal
   windows name equal anchors, and neighbouring windows mostly share one, so a text has about one anchor in
   13 bytes. Anchors that a single document has are dropped, and with them all windows that name them.
2. The windows of the remaining anchors travel as segments of text, and all segments of an anchor meet. Equal
   segments count once, for their smallest document. Where an anchor has several segments, their suffixes
   are sorted deep-shallow: multikey quicksort on 8-byte keys to a shallow depth, then a blind trie for each
   group with a longer common prefix. Windows that end up equal take the smallest document of their class.
   An anchor of very many documents would bring too many segments to one place: its windows part ways there
   and travel by a hash of their own bytes, again once for their smallest document.
3. Each document drops the bytes of its windows whose class has a smaller document.

Exact copies of a whole text are settled first, from a digest.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import group_count
from contrail.llm.text_arrays import SPAN, mix, prefix_hash, row_groups, text_bytes

#: Text bytes whose anchors meet in one group; about a million anchors, of which the repeated ones bring text.
GROUP_BYTES = 16 << 20
#: Bytes up to which suffixes are sorted by keys; longer common prefixes go to blind tries.
SHALLOW = 16
#: Segments that a task holds before it packs them; about 100 bytes each.
HELD_SEGMENTS = 200_000
#: Documents from which on an anchor's windows travel one by one, and the segments cut into windows at a time.
FREQUENT, CUT_SEGMENTS = 10_000, 20_000
_LOW = np.uint64((1 << 22) - 1)


def pieces(offsets: np.ndarray, limit: int, overlap: int) -> Iterator[tuple[int, int, int, int]]:
    """Cut rows into runs (first row, last row + 1, first byte, last byte + 1) of about ``limit`` bytes.

    A longer row is cut into pieces that overlap, so that every window of ``overlap`` + 1 bytes is whole in
    exactly one piece.
    """
    for a, b in row_groups(offsets, limit):
        s, e = int(offsets[a]), int(offsets[b])
        while e - s > limit + overlap:
            yield a, b, s, s + limit + overlap
            s += limit
        yield a, b, s, e


def segments(data: np.ndarray, rows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same anchor: first window start, number of windows, anchor hash.

    ``rows`` are the offsets of the rows in ``data``; windows lie inside one row.
    """
    gram = length // 2 + 1
    span = length - gram + 1  # grams in a window
    empty = np.zeros(0, np.int64)
    if len(data) < length:
        return empty, empty, empty.astype(np.uint64)
    sums, down = prefix_hash(data)
    hashes = mix((sums[gram:] - sums[:-gram]) * down[: len(data) - gram + 1])
    del sums
    least = (hashes & ~_LOW) | np.arange(len(hashes), dtype=np.uint64)
    reach = 1
    while reach * 2 <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < span:
        least = np.minimum(least[: len(least) - (span - reach)], least[span - reach :])
    inside = np.zeros(len(least) + 1, np.int8)  # +1 where a row's windows begin, -1 after its last
    begin, end = rows[:-1], rows[1:] - length + 1
    has = end > begin
    inside[begin[has]] += 1
    inside[end[has]] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    new = inside.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    new[begin[has]] = True
    stop = inside.copy()
    stop[:-1] &= new[1:] | ~inside[1:]
    first = np.flatnonzero(new)
    return first, np.flatnonzero(stop) + 1 - first, hashes[(least[first] & _LOW).astype(np.int64)]


def _row_anchors(column: pa.Array, length: int) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Segments of a text column, piece by piece: text bytes, their offset, and per segment its row, start, windows and anchor."""
    data, offsets = text_bytes(column)
    for a, b, s, e in pieces(offsets, SPAN, length - 1):
        own = data[s:e]
        rows = np.clip(offsets[a : b + 1], s, e) - s
        first, windows, codes = segments(own, rows, length)
        row = np.searchsorted(rows, first, "right") - 1 + a
        yield own, s, row, first, windows, codes


def _width(length: int) -> int:
    """Bytes that hold any segment: the windows that can share an anchor, rounded up to whole 8-byte keys."""
    return -(-(2 * length - length // 2 - 1) // 8) * 8


def _part(codes: np.ndarray, parts: int) -> np.ndarray:
    return ((codes >> np.uint64(33)) % np.uint64(parts)).astype(np.int64)


def _classes(codes: np.ndarray, part: np.ndarray | int) -> np.ndarray:
    """Group and 4-byte code of anchors as one number: what their group tells apart."""
    return (np.asarray(part).astype(np.uint64) << np.uint64(32)) | codes.astype(np.uint32)


def _owners(batch: pa.RecordBatch) -> np.ndarray:
    """Key and text hash of each row: rows with equal keys but other texts stay apart."""
    return np.stack([np.asarray(batch.column(k), np.int64) for k in (0, 1)], axis=1)


def _block(owners: np.ndarray) -> int:
    """A number that names a batch by its first row."""
    return int((mix(owners[:1, 0].view(np.uint64)) + owners[:1, 1].view(np.uint64)).view(np.int64)[0])


def _settled(owners: np.ndarray, parts: int) -> int:
    """The negative group for what a batch settles by itself: batches spread over as many groups as anchors do."""
    return -1 - _block(owners) % parts


def _blob_batch(part: int, owners: np.ndarray, names: list[str], blobs: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    """One row of packed arrays for a group. ``block`` names the batch, so that answers find back to it."""
    block = _block(owners)
    return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([block], pa.int64()), *(pa.array([x.tobytes()], pa.binary()) for x in blobs)], ["part", "block", *names])


def _joined(table: pa.Table, **kinds: type) -> list[np.ndarray]:
    """Each packed column as one array; owners have two numbers a row."""
    out = [np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table[name]]) for name, kind in kinds.items()]
    return [x.reshape(-1, 2) if name == "owners" else x for name, x in zip(kinds, out)]


def _blob_rows(owners: np.ndarray, lengths: np.ndarray, values: np.ndarray, name: str) -> pa.Table:
    """One row per owner with its share of ``values`` as bytes."""
    offsets = np.concatenate([[0], np.cumsum(lengths * values.itemsize)]).astype(np.int32)
    blob = pa.Array.from_buffers(pa.binary(), len(owners), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])
    return pa.table({"id": pa.array(owners[:, 0]), "hash": pa.array(owners[:, 1]), name: blob})


ANCHORS = ["owners", "lengths", "codes", "known", "number"]


def _anchor_blocks(parts: int, length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per group, the anchors of a batch's documents as 4-byte codes.

    An anchor of several documents of the batch is known to repeat: they get it back at once, under a
    negative group number, and a single copy travels for others to see, with their number. So a frequent
    anchor makes one entry per batch, not one per document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners = _owners(batch)
            got = [(row, codes) for _, _, row, _, _, codes in _row_anchors(batch.column(2), length)]
            if not got:
                continue
            owner, codes = (np.concatenate(x) for x in zip(*got))
            del got
            part, codes = _part(codes, parts), codes.astype(np.uint32)
            order = np.lexsort((owner, codes, part))
            part, codes, owner = part[order], codes[order], owner[order]
            same = np.zeros(len(codes) + 1, bool)
            same[1:-1] = (codes[1:] == codes[:-1]) & (part[1:] == part[:-1])
            once = np.ones(len(codes), bool)  # an anchor counts once a document
            once[1:] = ~same[1:-1] | (owner[1:] != owner[:-1])
            part, codes, owner = part[once], codes[once], owner[once]
            same = np.zeros(len(codes) + 1, bool)
            same[1:-1] = (codes[1:] == codes[:-1]) & (part[1:] == part[:-1])
            several = same[1:] | same[:-1]
            none = np.zeros(0, np.int64)
            yield packed(_settled(owners, parts), owners, owner[several], codes[several], codes[:0], none)
            head = np.flatnonzero(~same[:-1])
            number = np.diff([*head, len(codes)])  # documents of each anchor
            head, number = head[number > 1], number[number > 1]
            edges = np.searchsorted(part, np.arange(parts + 1))
            for p in range(parts):
                at = slice(edges[p], edges[p + 1])
                known = slice(*np.searchsorted(head, edges[p : p + 2]))
                yield packed(p, owners, owner[at][~several[at]], codes[at][~several[at]], codes[head[known]], number[known])

    def packed(part: int, owners: np.ndarray, owner: np.ndarray, codes: np.ndarray, known: np.ndarray, number: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(owner, kind="stable")
        present, lengths = np.unique(owner, return_counts=True)
        return _blob_batch(part, owners, ANCHORS, (owners[present], lengths, codes[order], known, number))

    return run


def _repeated_anchors(frequent: int) -> Callable[[pa.Table], pa.Table]:
    """The anchors of a group that more than one document has, packed per batch.

    ``often`` holds the classes of those that more than ``frequent`` documents have. Every batch with such an
    anchor is told, so that all agree on how its windows travel.
    """

    def run(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        if part < 0:
            return table.select(["block", "owners", "lengths", "codes"]).append_column("often", pa.array([b""] * len(table), pa.binary()))
        codes, known, number = _joined(table, codes=np.uint32, known=np.uint32, number=np.int64)
        every, at = np.unique(np.concatenate([codes, known]), return_inverse=True)
        total = np.bincount(at, np.concatenate([np.ones(len(codes), np.int64), number]), len(every))
        again, many = every[total > 1], every[total > frequent]
        out = []
        for row in table.select(["owners", "lengths", "codes", "known"]).to_batches(max_chunksize=1):
            owners, lengths, codes, known = _joined(pa.table(row), owners=np.int64, lengths=np.int64, codes=np.uint32, known=np.uint32)
            often = _classes(np.intersect1d(many, np.concatenate([codes, known])), part)
            hit = again[np.minimum(np.searchsorted(again, codes), len(again) - 1)] == codes if len(again) else np.zeros(len(codes), bool)
            lengths = np.bincount(np.repeat(np.arange(len(owners)), lengths)[hit], minlength=len(owners))
            out.append([x.tobytes() for x in (owners[lengths > 0], lengths[lengths > 0], codes[hit], often)])
        return pa.table({"block": table["block"], **{name: pa.array(x, pa.binary()) for name, x in zip(("owners", "lengths", "codes", "often"), zip(*out))}})

    return run


def _anchors_of_block(table: pa.Table) -> pa.Table:
    """The repeated anchors of each document of a batch, in order, and in rows of their own the classes of frequent ones."""
    owners, lengths, codes, often = _joined(table, owners=np.int64, lengths=np.int64, codes=np.uint32, often=np.uint64)
    owners = np.repeat(owners, lengths, axis=0)
    order = np.lexsort((codes, owners[:, 1], owners[:, 0]))
    owners, codes = owners[order], codes[order]
    # Classes of several groups can share a code; a document gets them all, and its segments tell them apart.
    often = often[np.argsort(often.astype(np.uint32), kind="stable")]
    first, last = (np.searchsorted(often.astype(np.uint32), codes, side) for side in ("left", "right"))
    number = last - first
    own = np.arange(number.sum()) + np.repeat(first - np.cumsum(number) + number, number)
    tables = [_rows_by_owner(owners, codes, "codes"), _rows_by_owner(np.repeat(owners, number, axis=0), often[own], "often")]
    return pa.concat_tables(tables, promote_options="default")


def _rows_by_owner(owners: np.ndarray, values: np.ndarray, name: str) -> pa.Table:
    """One row per owner with its values; equal owners stand together."""
    if not len(owners):
        return _blob_rows(owners, np.zeros(0, np.int64), values, name)
    new = np.ones(len(owners), bool)
    new[1:] = (owners[1:] != owners[:-1]).any(axis=1)
    at = np.flatnonzero(new)
    return _blob_rows(owners[at], np.diff([*at, len(owners)]), values, name)


def _text_rows(data: np.ndarray, first: np.ndarray, windows: np.ndarray, length: int) -> np.ndarray:
    """The text of each segment, zero after its end."""
    width = _width(length)
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    out = np.lib.stride_tricks.sliding_window_view(padded, width)[first]
    out[np.arange(width) >= (windows + length - 1)[:, None]] = 0
    return out


def _equal_segments(codes: np.ndarray, windows: np.ndarray, texts: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order segments by anchor and text; where a new text begins in that order; the text's smallest id."""
    digest = codes + windows.astype(np.uint64)
    for k in range(0, texts.shape[1], 8):
        digest = mix(digest + np.ascontiguousarray(texts[:, k : k + 8]).view(np.uint64).ravel())
    order = np.lexsort((starts, ids, digest, codes))
    new = np.ones(len(order), bool)
    new[1:] = (digest[order][1:] != digest[order][:-1]) | (codes[order][1:] != codes[order][:-1])
    at = np.flatnonzero(new)
    return order, new, np.repeat(ids[order][at], np.diff([*at, len(order)]))


def _window_digests(texts: np.ndarray, row: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """A hash of all ``length`` bytes from ``start[k]`` of text ``row[k]``."""
    keys = np.lib.stride_tricks.sliding_window_view(texts, 8, axis=1)
    digest = np.zeros(len(row), np.uint64)
    for depth in [*range(0, length - 8, 8), length - 8]:
        digest = mix(digest + np.ascontiguousarray(keys[row, start + depth]).view(np.uint64).ravel())
    return digest


def _each_window(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Segment and place in it of every window."""
    row = np.repeat(np.arange(len(windows)), windows)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)


SEGMENTS = ["owners", "starts", "windows", "codes", "texts"]


def _segment_blocks(parts: int, length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The segments of repeated anchors, packed per group.

    Among equal segments that come together only the smallest document's travels; the others are known to
    repeat and go out under a negative group number, without text. Segments of frequent anchors are cut into
    windows, which go to groups from ``parts`` on by their digest, with the digest as text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number = [], 0
        for batch in batches:
            owners = _owners(batch)
            # A row and a 4-byte code as one number, in order, to look up the anchors of many rows at once.
            wanted = np.concatenate([(np.uint64(k) << np.uint64(32)) | np.sort(np.concatenate([np.frombuffer(x, np.uint32) for x in row])) for k, row in enumerate(batch.column(3).to_pylist())])
            often = np.unique(np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(x, np.uint64) for row in batch.column(4).to_pylist() for x in row)]))
            offsets = text_bytes(batch.column(2))[1]
            for data, at, row, first, windows, codes in _row_anchors(batch.column(2), length):
                keys = (row.astype(np.uint64) << np.uint64(32)) | codes.astype(np.uint32)
                hit = wanted[np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)] == keys
                row, first, windows, codes = row[hit], first[hit], windows[hit], codes[hit]
                many = np.isin(_classes(codes, _part(codes, parts)), often)
                held.append((owners[row], first + at - offsets[row], windows, codes, _text_rows(data, first, windows, length), many))
                number += len(row)
                if number > HELD_SEGMENTS:
                    yield from flush(held)
                    held, number = [], 0
        if number:
            yield from flush(held)

    def flush(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        owners, starts, windows, codes, texts, many = (np.concatenate(x) for x in zip(*held))
        kept = yield from settle(owners, owners, starts, windows, codes, texts)
        some = kept[~many[kept]]
        yield from spread(_part(codes[some], parts), owners, *(x[some] for x in (owners, starts, windows, codes, texts)))
        kept = kept[many[kept]]
        for a in range(0, len(kept), CUT_SEGMENTS):
            some = kept[a : a + CUT_SEGMENTS]
            row, start = _each_window(windows[some])
            digests = _window_digests(texts[some], row, start, length)
            row = some[row]
            cut = owners[row], starts[row] + start, np.ones(len(row), np.int64), codes[row], digests.view(np.uint8).reshape(-1, 8)
            one = yield from settle(owners, *cut)
            yield from spread(parts + _part(digests[one], parts), owners, *(x[one] for x in cut))

    def settle(named: np.ndarray, owners: np.ndarray, starts: np.ndarray, windows: np.ndarray, codes: np.ndarray, texts: np.ndarray) -> Generator[pa.RecordBatch, None, np.ndarray]:
        """Send out what an earlier document here has too; returns the others, in order of their anchors."""
        order, _, least = _equal_segments(codes, windows, texts, owners[:, 0], starts)
        late = owners[order][:, 0] > least
        gone = order[late]
        yield _blob_batch(_settled(named, parts), named, SEGMENTS, (owners[gone], starts[gone], windows[gone], codes[:0], texts[:0]))
        return order[~late]

    def spread(part: np.ndarray, named: np.ndarray, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.argsort(part, kind="stable")
        groups, edges = np.unique(part[order], return_index=True)
        for p, s, e in zip(groups.tolist(), edges, [*edges[1:], len(part)]):
            yield _blob_batch(p, named, SEGMENTS, tuple(x[order[s:e]] for x in columns))

    return run


def blind_trie(strings: list[bytes]) -> list[list[int]]:
    """Group and order strings of equal length: lists of the indexes of equal strings, in string order.

    An inner node holds a depth and its branches by the byte there. A search compares only these bytes, and
    the leaf that it reaches then shows where the new string really differs.
    """
    size = 8 * len(strings[0])
    root: list = [strings[0], [0]]  # leaf: [string, indexes]; inner node: [depth, {byte: node}]
    for k in range(1, len(strings)):
        text, node = strings[k], root
        while type(node[0]) is int:
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        if node[0] == text:
            node[1].append(k)
            continue
        depth = (size - (int.from_bytes(node[0]) ^ int.from_bytes(text)).bit_length()) // 8
        other, above = node[0], None
        node = root
        while type(node[0]) is int and node[0] < depth:
            above, node = node, node[1][text[node[0]]]
        if type(node[0]) is int and node[0] == depth:
            node[1][text[depth]] = [text, [k]]
            continue
        split = [depth, {other[depth]: node, text[depth]: [text, [k]]}]
        if above is None:
            root = split
        else:
            above[1][text[above[0]]] = split
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        if type(node[0]) is int:
            stack += [node[1][b] for b in sorted(node[1], reverse=True)]
        else:
            out.append(node[1])
    return out


def suffix_classes(texts: np.ndarray, row: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """Rank of each suffix among all, compared by ``length`` bytes; equal ones have the same rank.

    ``texts`` holds a text per row of bytes; suffix k begins at ``start[k]`` of row ``row[k]``.
    """
    rank = np.zeros(len(row), np.int64)
    pending = np.arange(len(row))  # suffixes whose group has others, in order of their group
    windows = np.lib.stride_tricks.sliding_window_view(texts, 8, axis=1)
    for depth in range(0, SHALLOW, 8):
        # One level of multikey quicksort: order each group by the next 8 bytes and split it at changes.
        key = np.ascontiguousarray(windows[row[pending], start[pending] + depth]).view(">u8").ravel().astype(np.uint64)
        order = np.lexsort((key, rank[pending]))
        pending, key = pending[order], key[order]
        group = rank[pending]
        new = np.concatenate([[True], (group[1:] != group[:-1]) | (key[1:] != key[:-1])])
        old = np.concatenate([[True], group[1:] != group[:-1]])
        at = np.flatnonzero(new)
        # A group's rank is the number of suffixes before it.
        base = np.flatnonzero(old)
        inside = at - base[np.searchsorted(base, at, "right") - 1]
        rank[pending] = np.repeat(group[at] + inside, np.diff([*at, len(pending)]))
        sizes = np.diff([*at, len(pending)])
        pending = pending[np.repeat(sizes > 1, sizes)]
        if not len(pending):
            return rank
    rest = np.lib.stride_tricks.sliding_window_view(texts, length - SHALLOW, axis=1)
    group = rank[pending]
    at = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    for s, e in zip(at.tolist(), [*at[1:].tolist(), len(pending)]):
        own = pending[s:e]
        raw = np.ascontiguousarray(rest[row[own], start[own] + SHALLOW]).tobytes()
        size = length - SHALLOW
        place = int(group[s])
        for same in blind_trie([raw[k : k + size] for k in range(0, len(raw), size)]):
            rank[own[same]] = place
            place += len(same)
    return rank


def _repeats(parts: int, length: int) -> Callable[[pa.Table], pa.Table]:
    """Runs of windows (start, number) that a document with a smaller key has too, packed per batch."""

    def run(table: pa.Table) -> pa.Table:
        owners, starts, windows = _joined(table, owners=np.int64, starts=np.int64, windows=np.int64)
        part = table["part"][0].as_py()
        if part < 0:
            return table.select(["block", "owners", "starts", "windows"])
        blocks = np.repeat(np.asarray(table["block"].combine_chunks()), [len(x.as_buffer()) // 8 for x in table["starts"]])
        codes, texts = _joined(table, codes=np.uint64, texts=np.uint8)
        texts = texts.reshape(-1, _width(length) if part < parts else 8)
        # Equal segments of an anchor: the smallest key stands for them, all others lose the segment.
        order, new, least = _equal_segments(codes, windows, texts, owners[:, 0], starts)
        late = owners[order][:, 0] > least
        gone, one = order[late], order[~late]
        if part >= parts:  # single windows have no parts
            return packed(blocks[gone], owners[gone], starts[gone], windows[gone])
        # Anchors with several texts: parts of them may still be equal.
        at = np.flatnonzero(np.concatenate([[True], codes[order][1:] != codes[order][:-1]]))
        number = np.repeat(np.add.reduceat(new.astype(np.int64), at), np.diff([*at, len(order)]))
        one = one[number[~late] > 1]
        if not len(one):
            return packed(blocks[gone], owners[gone], starts[gone], windows[gone])
        row, start = _each_window(windows[one])
        rank = suffix_classes(texts[one], row, start, length)
        ids = owners[one][row][:, 0]
        order = np.lexsort((ids, rank))
        at = np.flatnonzero(np.concatenate([[True], rank[order][1:] != rank[order][:-1]]))
        late = order[ids[order] > np.repeat(ids[order][at], np.diff([*at, len(order)]))]
        single = one[row[late]]
        return packed(
            np.concatenate([blocks[gone], blocks[single]]),
            np.concatenate([owners[gone], owners[single]]),
            np.concatenate([starts[gone], starts[single] + start[late]]),
            np.concatenate([windows[gone], np.ones(len(late), np.int64)]),
        )

    def packed(blocks: np.ndarray, owners: np.ndarray, starts: np.ndarray, windows: np.ndarray) -> pa.Table:
        order = np.argsort(blocks, kind="stable")
        blocks = blocks[order]
        edges = [*np.flatnonzero(np.concatenate([np.ones(min(1, len(blocks)), bool), blocks[1:] != blocks[:-1]])), len(blocks)]
        parts = [order[s:e] for s, e in zip(edges[:-1], edges[1:])]
        blobs = {name: pa.array([x[p].tobytes() for p in parts], pa.binary()) for name, x in (("owners", owners), ("starts", starts), ("windows", windows))}
        return pa.table({"block": pa.array(blocks[edges[:-1]], pa.int64()), **blobs})

    return run


def _runs_of_block(table: pa.Table) -> pa.Table:
    """The repeated runs of windows (start, number) of each document of a batch."""
    owners, starts, windows = _joined(table, owners=np.int64, starts=np.int64, windows=np.int64)
    order = np.lexsort((starts, owners[:, 1], owners[:, 0]))
    runs = np.stack([starts[order], windows[order]], axis=1).view("i8,i8").ravel()
    return _rows_by_owner(owners[order], runs, "runs")


def _cut_texts(length: int, as_text: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut the removed runs out of each text; a copy of an earlier text loses everything.

    Columns after the runs go through unchanged.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(2))
            removed, spans, kept = [], [], []
            for k, (copy, blobs) in enumerate(zip(batch.column(3).to_pylist(), batch.column(4).to_pylist())):
                own = data[offsets[k] : offsets[k + 1]]
                if copy or not blobs:
                    removed.append(len(own) if copy else 0)
                    spans.append(int(copy))
                    kept.append(b"" if copy else own.tobytes())
                    continue
                runs = np.concatenate([np.frombuffer(x, np.int64) for x in blobs]).reshape(-1, 2)
                cover = np.bincount(runs[:, 0], minlength=len(own) + 1) - np.bincount(runs.sum(axis=1) + length - 1, minlength=len(own) + 1)
                gone = np.cumsum(cover[:-1]) > 0
                removed.append(int(gone.sum()))
                spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
                kept.append(own[~gone].tobytes())
            left = pa.array([x.decode(errors="ignore") for x in kept], pa.string()) if as_text else pa.array(kept, pa.binary())
            columns = [batch.column(0), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), left, *batch.columns[5:]]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "n_removed", "n_spans", "kept", *batch.schema.names[5:]])

    return run


def remove_repeated_passages(documents: DataFrame, text: str = "text", key: str = "doc_id", length: int = 50, as_text: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts in a document with a smaller key.

    Returns (``key``, n_bytes, n_removed, n_spans, kept), one row per input row: the text's UTF-8 length,
    the number of removed bytes, the number of maximal removed runs, and the remaining bytes. Strings are
    judged on the input, not on what is left; they may overlap and never cross documents. A null text
    counts as empty. Rows with equal keys never remove from each other. A row with a null key removes
    nothing and loses nothing. With ``as_text`` the remaining bytes are a string, without the characters that a
    removed run cut in two. Columns named in ``carry`` are added to the result; others are ignored.

    The texts are shuffled once, by key; all steps read that shuffle.
    """
    every = documents.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    every = every.select("id", F.xxhash64("text").alias("hash"), "text")
    rows = every.filter("id IS NOT NULL")
    parts = group_count(every, "text", GROUP_BYTES)
    digests = rows.filter(F.octet_length("text") >= length).groupBy(F.sha2("text", 256).alias("digest")).agg(F.min(F.struct("id", "hash")).alias("first"))
    first = digests.select("first.id", "first.hash", F.lit(True).alias("first"))
    keys = ["id", "hash"]
    texts = rows.join(first, keys)
    blobs = lambda names: "part int, block long, " + ", ".join(f"{x} binary" for x in names)
    anchors = texts.select(*keys, "text").mapInArrow(_anchor_blocks(parts, length), blobs(ANCHORS))
    anchors = anchors.groupBy("part").applyInArrow(_repeated_anchors(FREQUENT), "block long, owners binary, lengths binary, codes binary, often binary")
    anchors = anchors.groupBy("block").applyInArrow(_anchors_of_block, "id long, hash long, codes binary, often binary")
    anchors = anchors.groupBy(*keys).agg(F.collect_list("codes").alias("codes"), F.collect_list("often").alias("often"))
    found = rows.join(anchors, keys).select(*keys, "text", "codes", "often").mapInArrow(_segment_blocks(parts, length), blobs(SEGMENTS))
    runs = found.groupBy("part").applyInArrow(_repeats(parts, length), "block long, owners binary, starts binary, windows binary")
    runs = runs.groupBy("block").applyInArrow(_runs_of_block, "id long, hash long, runs binary")
    runs = runs.groupBy(*keys).agg(F.collect_list("runs").alias("runs"))
    copy = F.col("first").isNull() & (F.octet_length("text") >= length)
    judged = rows.join(first, keys, "left").join(runs, keys, "left").select(*keys, "text", copy.alias("copy"), "runs")
    whole = every.filter("id IS NULL").select(*keys, "text", F.lit(False), F.lit(None).cast("array<binary>"))
    schema = f"id long, n_bytes long, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}"
    if carry:  # joined apart, so that the shuffled texts stay the same for every step
        other = documents.select(F.col(key).cast("long").alias("id"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("hash"), F.struct(*carry).alias("carried"))
        judged = judged.join(other.filter("id IS NOT NULL").dropDuplicates(keys), keys, "left").select(*judged.columns, "carried")
        whole = documents.filter(F.col(key).isNull()).select(F.lit(None).cast("long"), F.lit(0).cast("long"), F.coalesce(F.col(text), F.lit("")), F.lit(False), F.lit(None).cast("array<binary>"), F.struct(*carry))
        schema += f", carried {judged.schema['carried'].dataType.simpleString()}"
    out = judged.union(whole).mapInArrow(_cut_texts(length, as_text), schema).withColumnRenamed("id", key)
    return out.select(key, "n_bytes", "n_removed", "n_spans", "kept", *(F.col(f"carried.{c}").alias(c) for c in carry))


def repeated_passage_removal(spark, base_dir: str) -> DataFrame:
    """What removing repeated 50-byte passages does to each document of the ``documents`` table.

    Returns doc_id, n_bytes, n_removed, n_spans and kept_sha256, the digest of the remaining bytes.
    """
    out = remove_repeated_passages(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
