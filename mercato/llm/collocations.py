"""Phrases whose words occur together more often than apart, per language.

Counts of frequent phrases are streams in two orders.  In prefix order a phrase
follows its own first words, in suffix order its own last words, so two merge
joins of sorted streams give both parts of every cut, and the longer phrases a
phrase lies in.  A phrase is frequent only if its parts are: each pass over the
texts counts phrases made of frequent shorter ones only.

Passes learn what is frequent from a bit table of fixed greatest size.  It never
lacks a frequent phrase; one too many costs time and falls at the exact count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.graph import saved
from mercato.llm.words import Block, blocks, gather, mix, prefix_hashes, span_hashes
from mercato.sources.tables import table_path

LEAST_COUNT = 100
LONGEST = 5
TOP = 2000
#: Bits of the table of frequent phrases: so many per phrase, and at most 2 ** MOST_BITS (16 MB).
BITS_PER_PHRASE = 16
MOST_BITS = 27
#: Bytes of text whose phrases are counted together in a task.
BLOCK_BYTES = 1 << 22

#: Keeps the hashes of languages apart.
_APART = np.uint64(0xD6E8FEB86659FD93)
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, 0x09]] = True
_MARK = np.zeros(256, bool)
_MARK[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = True


class _Phrases:
    """Words of a block with one blank after each, so that every phrase is one stretch of ``data``."""

    def __init__(self, block: Block):
        data = block.lower()
        marks, blanks = _MARK[data], _BLANK[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~(marks | blanks)
        border = np.zeros(len(data) + 1, bool)
        border[block.offsets] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
        self.text = np.searchsorted(block.offsets, starts, "right") - 1
        # A piece ends at a mark or with its text.
        passed = np.concatenate(([0], np.cumsum(marks)))[starts]
        self.piece_ends = np.ones(len(starts), bool)
        self.piece_ends[:-1] = (np.diff(passed) > 0) | (np.diff(self.text) > 0)
        picked, self.offsets = gather(starts, ends - starts + 1)
        self.data = np.append(data, np.uint8(0x20))[picked]
        self.data[self.offsets[1:] - 1] = 0x20
        self.total, self.inverse = prefix_hashes(self.data)

    def hashes(self, places: np.ndarray, size: int) -> np.ndarray:
        """``span_hashes`` of the phrases of ``size`` words from ``places`` on."""
        starts, ends = self.offsets[places], self.offsets[places + size] - 1
        return mix((self.total[ends] - self.total[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))

    def strings(self, places: np.ndarray, size: int) -> pa.Array:
        starts = self.offsets[places]
        picked, offsets = gather(starts, self.offsets[places + size] - 1 - starts)
        return pa.Array.from_buffers(
            pa.large_binary(), len(places), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(self.data[picked])]
        )


def _has(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes & np.uint64(len(known) * 64 - 1)
    return (known[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) > 0


def _count(low: int, high: int, known: np.ndarray | None) -> Callable:
    """Count phrases of ``low`` to ``high`` words whose parts of ``low - 1`` words are all in the table ``known``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            names, lang = langs.dictionary, np.asarray(langs.indices)
            for block in blocks(batch.column("text"), BLOCK_BYTES):
                found = _Phrases(block)
                own = lang[block.rows.start : block.rows.stop][found.text]
                if low == 1:
                    # The empty phrase stands for all words of a language.
                    words = np.bincount(own, minlength=len(names))
                    yield _rows(names, np.arange(len(names)), pa.array([b""] * len(names), pa.large_binary()), words, 0)
                places = np.arange(len(own))
                # Phrases grow by a word at a time, as long as they stay in their piece and their last part is frequent.
                for size in range(2, low):
                    places = places[~found.piece_ends[places + size - 2]]
                if low > 1:
                    places = places[_has(known, found.hashes(places, low - 1))]
                part = np.zeros(len(own) + 1, bool)
                part[places] = True
                for size in range(low, high + 1):
                    if size > 1:
                        places = places[~found.piece_ends[places + size - 2]]
                        places = places[part[places + size - low + 1]]
                    if not len(places):
                        break
                    # Within a block, phrases of a language are told apart by 64 bits of hash.
                    key = found.hashes(places, size) + own[places].astype(np.uint64) * _APART
                    _, first, count = np.unique(key, return_index=True, return_counts=True)
                    first = places[first]
                    yield _rows(names, own[first], found.strings(first, size), count, size)

    return run


def _rows(names: pa.Array, lang: np.ndarray, phrase: pa.Array, count: np.ndarray, size: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [names.take(pa.array(lang)), phrase.cast(pa.binary()), pa.array(np.full(len(lang), size, np.int32)), pa.array(count)],
        ["lang", "phrase", "size", "f"],
    )


def _frequent_phrases(texts: DataFrame, low: int, high: int, known: np.ndarray | None, least: int) -> DataFrame:
    schema = "lang string, phrase binary, size int, f bigint"
    counted = texts.mapInArrow(_count(low, high, known), schema).groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f"))
    return saved(counted.where((F.col("f") >= least) | (F.col("size") == 0)).withColumn("phrase", F.col("phrase").cast("string")))


def _bits(phrases: DataFrame) -> np.ndarray:
    """Bit table of phrases of any language."""
    wanted = BITS_PER_PHRASE * phrases.count()
    size = 1 << min(MOST_BITS, max(10, int(wanted).bit_length()))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("phrase")):
                hashes = span_hashes(block.data, block.offsets[:-1], block.offsets[1:])
                bit = np.unique(hashes & np.uint64(size - 1)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(bit >> 6), pa.array(bit & 63)], ["word", "bit"])

    words = phrases.select("phrase").mapInArrow(places, "word bigint, bit bigint").groupBy("word").agg(
        F.expr("bit_or(shiftleft(1L, CAST(bit AS INT)))").alias("bits")
    ).toArrow()
    table = np.zeros(size // 64, np.uint64)
    table[np.asarray(words["word"])] = np.asarray(words["bits"]).view(np.uint64)
    return table


def phrase_counts(texts: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """``(lang, phrase, size, f)`` of all phrases of up to ``longest`` words that occur ``least`` times in ``texts(lang, text)``.

    The row of size 0 counts all words of its language.
    """
    texts = texts.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    single = _frequent_phrases(texts, 1, 1, None, least)
    pairs = _frequent_phrases(texts, 2, 2, _bits(single.where("size = 1")), least)
    longer = _frequent_phrases(texts, 3, longest, _bits(pairs), least)
    return single.union(pairs).union(longer)


def collocations(texts: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language in ``texts(lang, text)`` whose words attract each other most.

    A phrase of 2 to ``longest`` words that occurs ``a >= least`` times among the
    language's ``n`` words is cut in two parts, which occur ``l`` and ``r`` times;
    its score is the least ``1000 * a * n / (l * r)`` over all cuts, rounded down.
    Phrases that only occur inside one longer phrase are left out.  Null and
    empty texts hold no words, a null language is ``und``, repeated rows count
    as often as they occur, and other columns are ignored.
    """
    counts = phrase_counts(texts, least, longest)
    words = F.split("phrase", " ")
    phrases = counts.where("size > 0")
    part = phrases.select("lang", F.col("phrase").alias("part"), F.col("f").alias("part_f")).hint("merge")
    cuts = phrases.where("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"), F.expr("explode(sequence(1, size - 1))").alias("k"))
    # Prefix order brings each phrase to its first words, suffix order to its last ones.
    first = cuts.withColumn("part", F.array_join(F.slice(words, 1, F.col("k")), " "))
    left = first.join(part, ["lang", "part"]).withColumnsRenamed({"part": "first", "part_f": "l"})
    last = left.withColumn("part", F.array_join(F.slice(words, F.col("k") + 1, F.col("size")), " "))
    both = saved(last.join(part, ["lang", "part"]).withColumnsRenamed({"part": "last", "part_f": "r"}))
    # A phrase that occurs as often with one more word before or after it never stands alone.
    inside = both.where("k = 1 AND r = a").select("lang", F.col("last").alias("phrase")).union(
        both.where("k = size - 1 AND l = a").select("lang", "first")
    ).distinct()
    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    # Products of three counts may pass 64 bits.
    score = F.expr("(1000 * CAST(a AS DECIMAL(19, 0)) * n) DIV (CAST(l AS DECIMAL(19, 0)) * r)")
    scored = both.join(totals, "lang").withColumn("score", score).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    ranked = scored.join(inside, ["lang", "phrase"], "left_anti").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("bigint"), "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score"
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language of the documents."""
    return collocations(spark.read.parquet(table_path(data_dir, "documents")).select("lang", "text"))
