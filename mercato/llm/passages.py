"""Removal of repeated passages: every byte inside a 100-byte string that also starts earlier.

A suffix order of the whole corpus would not fit one machine, so equal strings
are first brought together: every 100-byte window picks the least hash among
its 40-byte substrings as its anchor, and equal windows pick the same one.
Neighbouring windows with one anchor form a run.  Runs that are equal as a
whole need no more work.  Runs that share an anchor but differ around it go
through a Burrows-Wheeler transform: classes of equal prefixes are extended
backward breadth-first, so common prefixes come out by increasing length, and
the search stops at 100.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.words import BLOCK_BYTES, blocks, gather, mix, prefix_hashes
from mercato.sources.tables import table_path

LENGTH = 100
ANCHOR = 40
#: Runs of one anchor that one task compares; the windows of a larger group are dealt out by their own hashes.
GROUP_LIMIT = 16384
#: Bytes of runs put through one transform.
TRANSFORM_BYTES = 1 << 18

_LOW = np.uint64((1 << 24) - 1)
RUN, DONE, WINDOW = 0, 1, 2
#: Run hash of a copy that was found before the shuffle.
SEEN = 0

# A place packs where windows lie in a document: first start << 24 | text mark << 8 | number of windows.
# The mark tells texts apart whose documents share an id.


def _strings(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _marks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    view = memoryview(data)
    ends = offsets.tolist()
    return np.array([zlib.crc32(view[a:b]) & 0xFFFF for a, b in zip(ends, ends[1:])], np.int64)


def _anchored(data: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: (anchor hash, hash of the run, first window, windows)."""
    total, inverse = prefix_hashes(data)
    hashes = mix((total[ANCHOR:] - total[:-ANCHOR]) * inverse[: len(data) - ANCHOR + 1])
    # The least hash wins, the leftmost of equals: the position takes the place of the lowest bits.
    least = hashes & ~_LOW | np.arange(len(hashes), dtype=np.uint64)
    width, size = LENGTH - ANCHOR + 1, 1
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[: len(hashes) - width + 1], least[width - size :])
    anchor = (least & _LOW).astype(np.int64)
    whole = document[: len(anchor)] == document[LENGTH - 1 :]
    fresh = np.ones(len(anchor), bool)
    fresh[1:] = (anchor[1:] != anchor[:-1]) | (document[1 : len(anchor)] != document[: len(anchor) - 1])
    fresh[1:] |= whole[1:] != whole[:-1]
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(anchor))
    first, last = first[whole[first]], last[whole[first]]
    at = anchor[first]
    run = mix((total[last + LENGTH - 1] - total[first]) * inverse[first] + mix((at - first).astype(np.uint64)))
    return hashes[at], run ^ (last - first).astype(np.uint64), first, last - first


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            ids = np.asarray(batch.column("doc_id"))[block.rows.start : block.rows.stop]
            marks = _marks(block.data, block.offsets)
            document = np.repeat(np.arange(len(ids)), np.diff(block.offsets))
            for low in range(0, max(0, len(block.data) - LENGTH + 1), BLOCK_BYTES):
                piece = slice(low, low + BLOCK_BYTES + LENGTH - 1)
                anchor, run, first, count = _anchored(block.data[piece], document[piece])
                row = document[first + low]
                place = (first + low - block.offsets[row]) << 24 | marks[row] << 8 | count
                # Copies within the block need no comparison elsewhere: spread them, with SEEN for their run.
                order = np.lexsort((place, ids[row], run))
                copies = order[_later(ids[row][order], place[order], run[order])]
                run[copies], anchor[copies] = SEEN, mix(place[copies].astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (anchor.view(np.int64), run.view(np.int64), ids[row], place)],
                    ["anchor", "run", "doc_id", "place"],
                )


def _columns(batches: Iterator[pa.RecordBatch], names: list[str]) -> list[np.ndarray]:
    """Whole columns of a partition."""
    parts = [[np.asarray(b.column(n)) for n in names] for b in batches]
    return [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * len(names)


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where a new group begins in sorted rows."""
    fresh = np.zeros(len(keys[0]), bool)
    fresh[:1] = True
    for k in keys:
        fresh[1:] |= k[1:] != k[:-1]
    return fresh


def _later(ids: np.ndarray, place: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Sorted rows that come after the first of their group; copies of that first row do not."""
    fresh = _starts(*keys)
    first = np.flatnonzero(fresh)[np.cumsum(fresh) - 1] if len(ids) else np.zeros(0, np.int64)
    return (ids != ids[first]) | (place != place[first])


def _repeated_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs seen before as a whole (DONE), and the first of each kind where an anchor has several (RUN, WINDOW)."""
    anchor, run, ids, place = _columns(batches, ["anchor", "run", "doc_id", "place"])
    order = np.lexsort((place, ids, run, anchor))
    anchor, run, ids, place = anchor[order], run[order], ids[order], place[order]
    new_anchor, new_run = _starts(anchor), _starts(anchor, run)
    kinds = np.bincount(np.cumsum(new_anchor) - 1, new_run)[np.cumsum(new_anchor) - 1] if len(run) else order
    kind = np.where(kinds > GROUP_LIMIT, WINDOW, RUN)
    kind[_later(ids, place, anchor, run) | (run == SEEN)] = DONE
    keep = (kind == DONE) | (new_run & (kinds > 1))
    names = ["anchor", "doc_id", "place", "kind"]
    yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (anchor, ids, place, kind.astype(np.int32))], names)


def _located(docs: pa.Table, rows: pa.Table, names: list[str]) -> Iterator[tuple]:
    """Blocks of documents with the rows that lie in them: (block, ids, marks, document of each row, columns of rows)."""
    columns = [np.asarray(rows[n].combine_chunks()) for n in names]
    ids, place = np.asarray(rows["doc_id"].combine_chunks()), np.asarray(rows["place"].combine_chunks())
    key = lambda i, mark: mix(i.astype(np.uint64)) + mark.astype(np.uint64)
    wanted = key(ids, place >> 8 & 0xFFFF)
    order = np.argsort(wanted)
    wanted = wanted[order]
    all_ids = docs["doc_id"].combine_chunks()
    for block in blocks(docs["text"]):
        own = all_ids.slice(block.rows.start, len(block.rows))
        marks = _marks(block.data, block.offsets)
        keys = key(np.asarray(own.fill_null(0)), marks)
        low, high = np.searchsorted(wanted, keys), np.searchsorted(wanted, keys, "right")
        high[np.asarray(own.is_null())] = 0
        picked, _ = gather(low, np.maximum(high - low, 0))
        document = np.repeat(np.arange(len(keys)), np.maximum(high - low, 0))
        yield block, own, marks, document, [c[order[picked]] for c in columns]


_FOUND = pa.schema(
    [("key", pa.int64()), ("doc_id", pa.int64()), ("place", pa.int64()), ("kind", pa.int32()), ("bytes", pa.binary())]
)


def _found(key: np.ndarray, ids: np.ndarray, place: np.ndarray, kind: int, data: pa.Array | None = None) -> pa.Table:
    data = pa.nulls(len(key), pa.binary()) if data is None else data
    return pa.table([key, ids, place, np.full(len(key), kind, np.int32), data], schema=_FOUND)


def _with_bytes(docs: pa.Table, rows: pa.Table) -> pa.Table:
    """Fetch the bytes of runs, or the hashes of their windows, and join finished runs that touch."""
    out = [_FOUND.empty_table()]
    for block, own, _, document, (anchor, place, kind) in _located(docs, rows, ["anchor", "place", "kind"]):
        ids = np.asarray(own.fill_null(0))
        start, count = place >> 24, place & 0xFF
        done = np.flatnonzero(kind == DONE)
        done = done[np.lexsort((start[done], document[done]))]
        if len(done):
            out.append(_found(ids[document[done]], ids[document[done]], place[done], DONE))
        runs = np.flatnonzero(kind == RUN)
        if len(runs):
            picked, offsets = gather(block.offsets[document[runs]] + start[runs], count[runs] + LENGTH - 1)
            data = _strings(offsets, block.data[picked])
            out.append(_found(anchor[runs], ids[document[runs]], place[runs], RUN, data))
        loose = np.flatnonzero(kind == WINDOW)
        if len(loose):
            total, inverse = prefix_hashes(block.data)
            picked, _ = gather(start[loose], count[loose])
            row = np.repeat(loose, count[loose])
            at = block.offsets[document[row]] + picked
            hashes = mix((total[at + LENGTH] - total[at]) * inverse[at])
            one = picked << 24 | (place[row] & 0xFFFF00) | 1
            out.append(_found(hashes.view(np.int64), ids[document[row]], one, WINDOW))
    return pa.concat_tables(out)


def equal_prefixes(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Group the ``length``-byte windows of several strings: (window positions in suffix order, class of each).

    ``data`` holds the strings end to end.  The suffixes are ordered first;
    ``follow`` leads from each suffix to the one that starts a byte later, the
    inverse of the transform's last-to-first mapping.  Two neighbours in the
    order share n + 1 bytes if they share their first byte and their followers
    share n: each round extends all classes backward by one byte, and settles
    those borders whose common prefix ends there.
    """
    sizes = np.diff(offsets)
    n = len(data) + len(sizes)
    text = np.zeros(n + 128, np.int64)
    text[np.arange(len(data)) + np.repeat(np.arange(len(sizes)), sizes)] = data.astype(np.int64) + 1
    left = np.zeros(n, np.int64)
    left[np.arange(len(data)) + np.repeat(np.arange(len(sizes)), sizes)] = (
        np.repeat(offsets[1:], sizes) - np.arange(len(data))
    )
    rank = text[:n].copy()
    for i in range(1, 7):
        rank = rank << 9 | text[i : i + n]
    depth = 7
    while True:
        order = np.argsort(rank)
        fresh = _starts(rank[order])
        if depth >= length or fresh.all():
            break
        dense = np.zeros(n + depth, np.int64)
        dense[order] = np.cumsum(fresh)
        rank = dense[:n] * (n + 1) + dense[depth:]
        depth *= 2
    place = np.empty(n + 1, np.int32)
    place[order] = np.arange(n, dtype=np.int32)
    place[n] = 0
    follow, left = place[order + 1], left[order]
    border = _starts(text[order])
    active = np.flatnonzero(~border)
    before, after = follow[active - 1], follow[active]
    for known in range(1, length):
        # A suffix is only asked for as many bytes as its string still has.
        useful = left[active] > known
        active, before, after = active[useful], before[useful], after[useful]
        classes = np.cumsum(border, dtype=np.int32)
        settled = classes[before] != classes[after]
        border[active[settled]] = True
        active, before, after = active[~settled], before[~settled], after[~settled]
        if not len(active):
            break
    windows = left >= length
    border |= ~windows
    border[1:] |= ~windows[:-1]
    return (order - np.searchsorted(offsets + np.arange(len(offsets)), order, "right") + 1)[windows], np.cumsum(border)[windows]


def _ranges(ids: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(place)], ["doc_id", "place"])


def _later_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that also start earlier, as (doc_id, place)."""
    rows, loose = [], []
    for batch in batches:
        kind = np.asarray(batch.column("kind"))
        ids, place = np.asarray(batch.column("doc_id")), np.asarray(batch.column("place"))
        yield _ranges(ids[kind == DONE], place[kind == DONE])
        rows.append(batch.filter(pa.array(kind == RUN)))
        loose.append([x[kind == WINDOW] for x in (np.asarray(batch.column("key")), ids, place)])
    if not rows:
        return
    key, ids, place = (np.concatenate(x) for x in zip(*loose, strict=True))
    order = np.lexsort((place, ids, key))
    key, ids, place = key[order], ids[order], place[order]
    later = _later(ids, place, key)
    yield _ranges(ids[later], place[later])

    table = pa.Table.from_batches(rows).combine_chunks().sort_by("key")
    if not table.num_rows:
        return
    sizes = np.concatenate(([0], np.cumsum(np.asarray(pa.compute.binary_length(table["bytes"].combine_chunks())))))
    borders = np.append(np.flatnonzero(_starts(np.asarray(table["key"].combine_chunks()))), table.num_rows)
    low = 0
    while low < table.num_rows:
        fits = np.searchsorted(sizes[borders], sizes[low] + TRANSFORM_BYTES, "right") - 1
        high = int(borders[max(fits, np.searchsorted(borders, low, "right"))])
        part = table.slice(low, high - low)
        ids, place = (np.asarray(part[n].combine_chunks()) for n in ("doc_id", "place"))
        block = next(blocks(part["bytes"], 1 << 62))
        at, group = equal_prefixes(block.data, block.offsets)
        run = np.searchsorted(block.offsets, at, "right") - 1
        start = (place[run] >> 24) + at - block.offsets[run]
        mark = place[run] & 0xFFFF00
        # Rank of (document, start) decides which window of a class came first.
        order = np.lexsort((mark, start, ids[run]))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.cumsum(_starts(ids[run][order], start[order], mark[order]))
        fresh = _starts(group)
        least = np.minimum.reduceat(rank, np.flatnonzero(fresh)) if len(rank) else rank
        later = rank != least[np.cumsum(fresh) - 1] if len(rank) else np.zeros(0, bool)
        at, run, start, mark = at[later], run[later], start[later], mark[later]
        order = np.argsort(at)
        at, run, start, mark = at[order], run[order], start[order], mark[order]
        fresh = _starts(at - np.arange(len(at)), run)
        begin = np.flatnonzero(fresh)
        count = np.diff(np.append(begin, len(at)))
        yield _ranges(ids[run[begin]], start[begin] << 24 | mark[begin] | count)
        low = high


def _without(docs: pa.Table, rows: pa.Table) -> pa.Table:
    """Cut the found windows out of the documents."""
    out = {n: [] for n in ("doc_id", "n_bytes", "n_removed", "n_spans", "kept")}
    for block, own, _, document, (place,) in _located(docs, rows, ["place"]):
        size = len(block.data)
        change = np.zeros(size + 1, np.int64)
        start = block.offsets[document] + (place >> 24)
        np.add.at(change, start, 1)
        np.add.at(change, start + (place & 0xFF) + LENGTH - 1, -1)
        gone = np.cumsum(change[:size]) > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        firsts = block.offsets[:-1][np.diff(block.offsets) > 0]
        begins[firsts] = gone[firsts]
        removed = np.concatenate(([0], np.cumsum(gone)))[block.offsets]
        spans = np.concatenate(([0], np.cumsum(begins)))[block.offsets]
        out["doc_id"].append(own)
        out["n_bytes"].append(pa.array(np.diff(block.offsets)))
        out["n_removed"].append(pa.array(np.diff(removed)))
        out["n_spans"].append(pa.array(np.diff(spans)))
        out["kept"].append(_strings(block.offsets - removed, block.data[~gone]))
    types = [pa.int64()] * 4 + [pa.binary()]
    return pa.table({n: pa.chunked_array(c, t) for (n, c), t in zip(out.items(), types, strict=True)})


def _digests(docs: pa.Table, rows: pa.Table) -> pa.Table:
    cut = _without(docs, rows)
    digest = [hashlib.sha256(x.as_buffer()).hexdigest() for c in cut["kept"].chunks for x in c]
    return cut.drop_columns("kept").append_column("kept_sha256", pa.array(digest, pa.string()))


def remove_repeated_passages(docs: DataFrame, digest: bool = False) -> DataFrame:
    """Cut from ``docs(doc_id, text)`` every byte of a 100-byte string that also starts earlier.

    Earlier means in a document of smaller id, or before in the same one;
    strings never cross documents and are judged on the input.  Returns
    (doc_id, n_bytes, n_removed, n_spans, kept), ``kept`` being the bytes left;
    with ``digest`` their SHA-256 as ``kept_sha256`` instead.  A null text is an
    empty one.  Equal rows are one document and share a result; other texts of
    a repeated id count as documents of that id.  Rows without an id stay whole.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucket = lambda c: F.pmod(F.xxhash64(c), F.lit(parts * 4)).alias("bucket")
    # Both look-ups below read this one exchange of the texts.
    texts = docs.select("doc_id", "text", bucket(F.coalesce("doc_id", F.xxhash64("text")))).groupBy("bucket")
    runs = (
        docs.where("doc_id IS NOT NULL").select("doc_id", "text")
        .mapInArrow(_runs, "anchor bigint, run bigint, doc_id bigint, place bigint")
        .repartition(parts, "anchor")
        .mapInArrow(_repeated_runs, "anchor bigint, doc_id bigint, place bigint, kind int")
    )
    found = (
        texts.cogroup(runs.withColumn("bucket", bucket("doc_id")).groupBy("bucket"))
        .applyInArrow(_with_bytes, "key bigint, doc_id bigint, place bigint, kind int, bytes binary")
        .repartition(parts, "key")
        .mapInArrow(_later_windows, "doc_id bigint, place bigint")
    )
    cut = texts.cogroup(found.withColumn("bucket", bucket("doc_id")).groupBy("bucket"))
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint"
    if digest:
        return cut.applyInArrow(_digests, f"{schema}, kept_sha256 string")
    return cut.applyInArrow(_without, f"{schema}, kept binary")


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the removal of repeated passages takes from each document."""
    return remove_repeated_passages(spark.read.parquet(table_path(data_dir, "documents")), digest=True)
