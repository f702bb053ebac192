"""Best documents of each query by their words, searched in intervals of documents.

Each word has a posting list of documents and impacts, and over all lists lies a
sparse table of range maxima.  The sum of a query's maxima in an interval bounds
every score in it.  The search takes the interval of highest bound, scores the
document where one list has its maximum, and splits the interval there, until no
interval can hold a better document than those found.

A task searches its documents segment by segment and carries its best documents
on, so later segments are cut off sooner; the best of all tasks are merged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.graph import saved
from mercato.llm.lookup import HashIndex
from mercato.llm.words import blocks, gather, span_hashes
from mercato.sources.tables import table_path

TOP = 10
#: Queries that every task holds at once; more queries take several passes over the documents.
QUERIES_PER_PASS = 10_000
#: Postings of a segment, and intervals that a query has searched at once.
SEGMENT_POSTINGS = 1 << 19
WAVE = 8
#: Stands for a missing document id, which comes last among equals.
_NO_ID = np.iinfo(np.int64).max

_WORD = np.ones(256, bool)
_WORD[:128] = [chr(b).isalnum() for b in range(128)]


def _terms(block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of a block of texts, and the place of each text's first one."""
    data = block.lower()
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _WORD[data]
    border = np.zeros(len(data) + 1, bool)
    border[block.offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    return span_hashes(data, starts, ends), np.searchsorted(starts, block.offsets)


@dataclass
class Queries:
    """Queries as terms: query ``i`` has ``terms[first[i]:first[i + 1]]``, each ``repeats`` times."""

    index: HashIndex
    first: np.ndarray
    terms: np.ndarray
    repeats: np.ndarray


def _queries(texts: pa.ChunkedArray) -> Queries:
    parts = []
    for block in blocks(texts):
        hashes, first = _terms(block)
        parts.append((hashes, np.repeat(np.arange(len(first) - 1) + block.rows.start, np.diff(first))))
    hashes, query = (np.concatenate(p) for p in zip(*parts))
    index = HashIndex(hashes)
    pairs, repeats = np.unique(np.stack([query, index.find(hashes)]), axis=1, return_counts=True)
    return Queries(index, np.searchsorted(pairs[0], np.arange(len(texts) + 1)), pairs[1], repeats)


def _postings(index: HashIndex) -> Callable:
    """Length of each document in terms, and the known terms in it with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                hashes, first = _terms(block)
                place = index.find(hashes)
                text = np.repeat(np.arange(len(first) - 1), np.diff(first))
                known = place >= 0
                width = len(index.keys) + 1
                pair, count = np.unique(text[known] * width + place[known], return_counts=True)
                ends = np.searchsorted(pair, np.arange(len(first)) * width).astype(np.int32)
                lists = lambda values: pa.ListArray.from_arrays(pa.array(ends), pa.array(values))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[block.rows.start : block.rows.stop],
                        pa.array(np.diff(first).astype(np.int64)), lists((pair % width).astype(np.int32)), lists(count.astype(np.int64)),
                    ],
                    ["doc_id", "n", "terms", "counts"],
                )

    return run


class _Best:
    """The best documents of each query so far, best first."""

    def __init__(self, queries: int, top: int):
        self.scores = np.zeros((queries, top), np.int64)
        self.ids = np.full((queries, top), _NO_ID)

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Add documents; each is added once."""
        changed, row = np.unique(query, return_inverse=True)
        top = self.scores.shape[1]
        query = np.concatenate((row, np.repeat(np.arange(len(changed)), top)))
        ids = np.concatenate((ids, self.ids[changed].ravel()))
        scores = np.concatenate((scores, self.scores[changed].ravel()))
        order = np.lexsort((ids, -scores, query))
        first = np.searchsorted(query[order], np.arange(len(changed)))
        kept = order[first[:, None] + np.arange(top)]
        self.ids[changed], self.scores[changed] = ids[kept], scores[kept]

    def open(self, query: np.ndarray, bound: np.ndarray, least_id: np.ndarray) -> np.ndarray:
        """Whether documents of at least this id and at most this score could still be among the best."""
        last = self.scores[query, -1]
        return (bound > last) | ((bound == last) & (bound > 0) & (least_id < self.ids[query, -1]))


class _Segment:
    """Posting lists of some documents, ordered by term and document, under a sparse table of maxima."""

    def __init__(self, ids: np.ndarray, document: np.ndarray, term: np.ndarray, impact: np.ndarray, terms: int):
        self.ids = ids
        order = np.lexsort((document, term))
        self.document, self.impact = document[order], impact[order]
        self.first = np.searchsorted(term[order], np.arange(terms + 1))
        self.key = term[order].astype(np.int64) * len(ids) + self.document
        # highest[k][i]: place of the greatest impact among the 2 ** k postings from i on.
        longest = int(np.diff(self.first).max(initial=1))
        self.highest = [np.arange(len(order), dtype=np.int32)]
        for k in range(longest.bit_length() - 1):
            below, step = self.highest[-1], 1 << k
            left, right = below[:-step], below[step:]
            self.highest.append(np.where(self.impact[left] >= self.impact[right], left, right))
        self.starts = np.cumsum([0, *(len(h) for h in self.highest)])
        self.highest = np.concatenate(self.highest)

    def maxima(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Place of the greatest impact in each range of postings; two overlapping powers of two cover a range."""
        level = np.frexp(high - low)[1] - 1
        left = self.highest[self.starts[level] + low]
        right = self.highest[self.starts[level] + high - (1 << level)]
        return np.where(self.impact[left] >= self.impact[right], left, right)

    def search(self, queries: Queries, best: _Best) -> None:
        """Bring the documents of this segment into the best of each query."""
        # A cell is the part of a posting list inside an interval; an interval is the cells from one start to the next.
        query = np.repeat(np.arange(len(queries.first) - 1), np.diff(queries.first))
        cells = np.stack([self.first[queries.terms], self.first[queries.terms + 1], queries.repeats, queries.terms])
        frontier = self._intervals(query, np.zeros(len(query), np.int64), cells, best)
        while len(frontier[0]):
            query, bound, split, least, starts, sizes, cells = frontier
            # The intervals of highest bound of each query.
            order = np.lexsort((-bound, query))
            place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
            now, later = order[place < WAVE], order[place >= WAVE]
            picked, offsets = gather(starts[now], sizes[now])
            low, high, repeats, term = cells[:, picked]
            owner = np.repeat(np.arange(len(now)), sizes[now])
            at = np.searchsorted(self.key, term * len(self.ids) + split[now][owner])
            at = np.clip(at, low, high)
            hit = (at < high) & (self.document[np.minimum(at, len(self.document) - 1)] == split[now][owner])
            scores = np.add.reduceat(np.where(hit, self.impact[np.minimum(at, len(self.impact) - 1)] * repeats, 0), offsets[:-1])
            best.add(query[now], self.ids[split[now]], scores)
            sides = np.concatenate((np.stack([low, at, repeats, term]), np.stack([at + hit, high, repeats, term])), axis=1)
            interval = np.concatenate((owner * 2, owner * 2 + 1))
            order = np.argsort(interval, kind="stable")
            interval = interval[order]
            least_now = np.where(interval % 2, split[now][interval // 2] + 1, least[now][interval // 2])
            new = self._intervals(query[now][interval // 2], least_now, sides[:, order], best, interval)
            later = later[best.open(query[later], bound[later], self.ids[least[later]])]
            kept, offsets = gather(starts[later], sizes[later])
            old = (query[later], bound[later], split[later], least[later], offsets[:-1], sizes[later], cells[:, kept])
            frontier = tuple(
                np.concatenate((a, b + len(kept)) if i == 4 else (a, b), axis=-1) for i, (a, b) in enumerate(zip(old, new))
            )

    def _intervals(self, query, least, cells, best: _Best, interval=None) -> tuple:
        """Bounds and splits of the intervals whose cells these are, without those that hold no better document."""
        interval = query if interval is None else interval
        full = cells[0] < cells[1]
        query, least, cells, interval = query[full], least[full], cells[:, full], interval[full]
        starts = np.flatnonzero(np.diff(interval, prepend=-1))
        sizes = np.diff(starts, append=len(interval))
        if not len(starts):
            return query, query, query, least, starts, sizes, cells
        top = self.maxima(cells[0], cells[1])
        impact = self.impact[top] * cells[2]
        bound = np.add.reduceat(impact, starts)
        # Split where the greatest impact of all lists lies.
        owner = np.repeat(np.arange(len(starts)), sizes)
        greatest = np.flatnonzero(impact == np.maximum.reduceat(impact, starts)[owner])
        split = self.document[top[greatest[np.searchsorted(owner[greatest], np.arange(len(starts)))]]]
        good = np.flatnonzero(best.open(query[starts], bound, self.ids[np.minimum(least[starts], len(self.ids) - 1)]))
        picked, offsets = gather(starts[good], sizes[good])
        return query[starts][good], bound[good], split[good], least[starts][good], offsets[:-1], sizes[good], cells[:, picked]


def _search(queries: Queries, weights: np.ndarray, documents: int, length: int, top: int) -> Callable:
    def segment(parts: list[pa.RecordBatch]) -> _Segment:
        table = pa.Table.from_batches(parts).combine_chunks()
        ids = np.asarray(table["doc_id"].fill_null(_NO_ID), np.int64)
        order = np.argsort(ids, kind="stable")
        rank = np.empty(len(ids), np.int64)
        rank[order] = np.arange(len(ids))
        terms, counts = (table[c].combine_chunks() for c in ("terms", "counts"))
        sizes = np.asarray(terms.value_lengths())
        n = np.asarray(table["n"])
        m = 100 - 75 + 75 * n * documents // length
        tf, term = np.asarray(counts.flatten()), np.asarray(terms.flatten())
        impact = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(m, sizes)))
        scoring = impact > 0
        return _Segment(ids[order], np.repeat(rank, sizes)[scoring], term[scoring], impact[scoring], len(weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(queries.first) - 1, top)
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch.column("terms").flatten())
            if size >= SEGMENT_POSTINGS:
                segment(waiting).search(queries, best)
                waiting, size = [], 0
        if size:
            segment(waiting).search(queries, best)
        query, place = np.nonzero(best.scores)
        ids = best.ids[query, place]
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(ids, mask=ids == _NO_ID), pa.array(best.scores[query, place])], ["query", "doc_id", "score"]
        )

    return run


def best_documents(documents: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of ``documents(doc_id, text)`` for each of ``queries(item_id, text)``, best first.

    Returns ``(item_id, rank, doc_id, score)``.  Terms are runs of letters A-Z,
    digits and characters beyond ASCII, in any case of A-Z.  Rare terms and
    frequent ones in short documents weigh most; a document without a term of
    the query is never returned.  Equal scores go by ``doc_id``, missing ids
    last.  A null or empty text holds no term, repeated rows are documents or
    queries of their own, and other columns are ignored.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("bigint"), "text")
    queries = queries.where("text IS NOT NULL").select("item_id", "text")
    schema = "item_id bigint, rank int, doc_id bigint, score bigint"
    passes = -(-queries.count() // QUERIES_PER_PASS)
    found = [spark.createDataFrame([], schema)]
    for number in range(passes):
        table = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).toArrow()
        if table.num_rows:
            found.append(_one_pass(documents, table, top))
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result


def _one_pass(documents: DataFrame, table: pa.Table, top: int) -> DataFrame:
    queries = _queries(table["text"])
    postings = saved(
        documents.mapInArrow(_postings(queries.index), "doc_id bigint, n bigint, terms array<int>, counts array<bigint>").where("n > 0")
    )
    total, length = postings.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    holding = postings.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    weights = np.zeros(len(queries.index.keys), np.int64)
    weights[np.asarray(holding["term"])] = [
        math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) for df in holding["count"].to_pylist()
    ]
    rows = postings.mapInArrow(_search(queries, weights, total, length, top), "query bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    items = postings.sparkSession.createDataFrame(
        pa.table({"query": np.arange(table.num_rows), "item_id": table["item_id"].cast(pa.int64())})
    )
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(items, "query").select(
        "item_id", "rank", "doc_id", "score"
    )


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents nearest to each benchmark item by their words."""
    return best_documents(*(spark.read.parquet(table_path(data_dir, n)) for n in ("documents", "benchmark")))
