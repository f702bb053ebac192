"""Benchmark items inside training documents, also edited ones.

Every word n-gram of a benchmark item is a seed, so those that edits left intact
find the copy.  A passage that holds enough seeds of an item, more than a phrase
common to many items gives, is aligned with it by Smith-Waterman over words, and
the alignment's score tells how much of the item the document repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.lookup import HashIndex
from mercato.llm.words import blocks, ngram_hashes, words
from mercato.sources.tables import table_path

#: Words of a seed.
SEED_WORDS = 3
#: Alignment score over that of a perfect copy from which a document counts as contaminated.
SIMILARITY = 0.75
MATCH, MISMATCH, GAP = 2, -1, -1
#: A passage is aligned if it holds one seed for so many words of the item.  A copy with a sixth of its
#: words replaced, the most that SIMILARITY allows, keeps four times as many; a common phrase alone does not.
WORDS_PER_SEED = 8
#: Shorter items occur in ordinary text and are left out.
LEAST_WORDS = 5
#: Items that every task holds at once; a larger benchmark takes several passes over the documents.
ITEMS_PER_PASS = 20_000
#: Alignment cells computed at once.
CELLS = 1 << 20


@dataclass
class Items:
    """Benchmark items as word hashes, with the places of their n-grams in the order of an index."""

    ids: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    grams: HashIndex
    owner: np.ndarray
    position: np.ndarray
    gram: np.ndarray


def _items(table: pa.Table) -> Items:
    block = next(blocks(table["text"], 1 << 62))
    found = words(block)
    all_grams = ngram_hashes(found.hashes, SEED_WORDS)
    owner = np.repeat(np.arange(table.num_rows), found.counts)
    position = np.arange(len(owner)) - found.first[owner]
    whole = np.flatnonzero((found.counts[owner] - position >= SEED_WORDS) & (found.counts[owner] >= LEAST_WORDS))
    grams = HashIndex(all_grams[whole])
    ids = np.asarray(table["item_id"].combine_chunks())
    gram = grams.find(all_grams[whole])
    order = np.argsort(gram, kind="stable")
    whole = whole[order]
    return Items(ids, found.first, found.hashes, grams, owner[whole], position[whole], gram[order])


def align(items: np.ndarray, passages: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman over words for many pairs: (score over a perfect copy's, place of the last aligned word).

    Rows of ``items`` are padded with 0 and rows of ``passages`` with 1, which
    match nothing; ``lengths`` are the items' words.
    """
    width = passages.shape[1]
    slope = -GAP * np.arange(width, dtype=np.int32)
    above = np.zeros((len(items), width + 1), np.int32)
    best, last = np.zeros(len(items), np.int32), np.zeros(len(items), np.int64)
    for column in range(items.shape[1]):
        step = np.where(passages == items[:, column, None], MATCH, MISMATCH)
        row = np.maximum(above[:, :-1] + step, above[:, 1:] + GAP)
        np.maximum(row, 0, out=row)
        # Gaps along the passage: the best start to the left, less one gap per word in between.
        row = np.maximum.accumulate(row + slope, axis=1) - slope
        above[:, 1:] = row
        top = row.max(axis=1)
        better = top > best
        best[better], last[better] = top[better], row[better].argmax(axis=1)
    return best / (MATCH * np.maximum(lengths, 1)), last


def _matches(items: Items) -> Callable:
    sizes = np.diff(items.first)
    first_use = np.searchsorted(items.gram, np.arange(len(items.grams.keys) + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for block in blocks(batch.column("text")):
                found = words(block)
                place = items.grams.find(ngram_hashes(found.hashes, SEED_WORDS))
                hits = np.flatnonzero(place >= 0)
                uses = first_use[place[hits] + 1] - first_use[place[hits]]
                at = np.repeat(hits, uses)
                use = np.arange(len(at)) - np.repeat(np.cumsum(uses) - uses, uses) + np.repeat(first_use[place[hits]], uses)
                item, document = items.owner[use], np.searchsorted(found.first, at, "right") - 1
                # Where the item would begin; seeds of one copy agree up to its edits and share a passage.
                begin = at - items.position[use]
                room = sizes[item] // 4 + 4
                _, pair, seeds = np.unique(
                    np.stack([document, item, begin // room]), axis=1, return_index=True, return_counts=True
                )
                pair = pair[seeds >= sizes[item[pair]] // WORDS_PER_SEED]
                document, item, begin, room = document[pair], item[pair], begin[pair], room[pair]
                low = np.maximum(begin - room, found.first[document])
                high = np.minimum(begin + sizes[item] + 2 * room, found.first[document + 1])
                order = np.argsort(high - low, kind="stable")
                done = 0
                while done < len(order):
                    width = int((high - low)[order[done]]) * 2
                    deep = max(1, CELLS // max(1, width * 2))
                    now = order[done : done + deep]
                    now = now[(high - low)[now] <= width]
                    done += len(now)
                    spread = lambda start, size, pad: np.where(
                        np.arange(size.max()) < size[:, None],
                        np.take(pad[0], start[:, None] + np.arange(size.max()), mode="clip"), np.uint64(pad[1]),
                    )
                    score, last = align(
                        spread(items.first[item[now]], sizes[item[now]], (items.hashes, 0)),
                        spread(low[now], (high - low)[now], (found.hashes, 1)), sizes[item[now]],
                    )
                    good = now[score >= SIMILARITY]
                    if len(good):
                        yield pa.RecordBatch.from_arrays(
                            [
                                ids.take(pa.array(document[good] + block.rows.start)), pa.array(items.ids[item[good]]),
                                pa.array(score[score >= SIMILARITY]),
                                pa.array(low[good] + last[score >= SIMILARITY] - found.first[document[good]]),
                            ],
                            ["doc_id", "item_id", "similarity", "last_word"],
                        )

    return run


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs (doc_id, item_id, similarity, last_word) of documents and the benchmark items they repeat.

    ``last_word`` is the place in the document of the last word of the best
    copy.  Items of fewer than ``LEAST_WORDS`` words and null texts match
    nothing; rows with equal ids count as one document or item.
    """
    docs = docs.select("doc_id", "text")
    benchmark = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
    passes = -(-benchmark.count() // ITEMS_PER_PASS)
    schema = "doc_id bigint, item_id bigint, similarity double, last_word bigint"
    found = docs.sparkSession.createDataFrame([], schema)
    for number in range(passes):
        table = benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toArrow()
        if not table.num_rows:
            continue
        found = found.unionByName(docs.mapInArrow(_matches(_items(table)), schema))
    best = F.max(F.struct("similarity", -F.col("last_word"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.similarity", (-F.col("best.col2")).alias("last_word")
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents repeat."""
    return contaminated(*(spark.read.parquet(table_path(data_dir, n)) for n in ("documents", "benchmark")))
