"""Language identification with segmentation-marginalised unigrams.

Every language has a probability for each piece of a fixed public vocabulary.
A word's probability is the sum over all its segmentations into pieces, found
by a forward recursion; a text's is the product over its words.  The piece
probabilities are fitted by expectation-maximisation over the segmentations.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.lookup import HashIndex
from mercato.llm.words import Words, blocks, gather, mix, prefix_hashes, span_hashes, words
from mercato.sources.tables import table_path

#: Labelled documents per language that the fit reads, on average over samples.
SAMPLE_PER_LANGUAGE = 1500
ROUNDS = 4
#: Longest piece in bytes, and longest stretch of a word that is segmented as one.
MAX_PIECE = 12
MAX_STRETCH = 24
VOCABULARY_FILE = "piece_bpe_32k.model"


@dataclass
class PieceModel:
    """Piece probabilities: ``weights[p, k]`` for the hashed piece ``p`` in ``languages[k]``."""

    languages: list[str]
    pieces: HashIndex
    weights: np.ndarray


def vocabulary(folder: str | None = None) -> HashIndex:
    """Hashes of the pieces of the public vocabulary and of all single bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    pieces = {model.id_to_piece(i).replace("▁", "").lower().encode() for i in range(model.get_piece_size())}
    found = {p for p in pieces if 1 <= len(p) <= MAX_PIECE} | {bytes([b]) for b in range(256)}
    data = np.frombuffer(b"".join(sorted(found)), np.uint8)
    ends = np.cumsum([len(p) for p in sorted(found)])
    return HashIndex(span_hashes(data, np.concatenate(([0], ends[:-1])), ends))


def _stretches(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut words into stretches of bounded length, longest first: (start, length, word)."""
    parts = np.maximum(1, -(-(ends - starts) // MAX_STRETCH))
    word = np.repeat(np.arange(len(starts)), parts)
    begin = starts[word] + MAX_STRETCH * (np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts))
    size = np.minimum(MAX_STRETCH, ends[word] - begin)
    order = np.argsort(-size, kind="stable")
    return begin[order], size[order], word[order]


def _lattice(data: np.ndarray, starts: np.ndarray, size: np.ndarray, pieces: HashIndex) -> Iterator[tuple]:
    """For each end position in a stretch: (position, length, stretches, pieces) of the pieces that end there.

    Stretches come longest first, so those that reach a position are the first ones.
    """
    total, inverse = prefix_hashes(data)
    for position in range(1, int(size.max(initial=0)) + 1):
        until = starts[: np.searchsorted(-size, -position, "right")] + position
        ends = total[until]
        for length in range(1, min(position, MAX_PIECE) + 1):
            low = until - length
            found = pieces.find(mix((ends - total[low]) * inverse[low] + np.uint64(length)))
            rows = np.flatnonzero(found >= 0)
            yield position, length, rows, found[rows]


def word_scores(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, model: PieceModel) -> np.ndarray:
    """Natural log probability of each word in each language, over all segmentations."""
    begin, size, word = _stretches(data, starts, ends)
    forward = np.zeros((MAX_STRETCH + 1, len(begin), len(model.languages)))
    forward[0] = 1
    for position, length, rows, piece in _lattice(data, begin, size, model.pieces):
        forward[position, rows] += forward[position - length, rows] * model.weights[piece]
    scores = np.log(forward[size, np.arange(len(begin))])
    out = np.zeros((len(starts), len(model.languages)))
    np.add.at(out, word, scores)
    return out


class _Scores:
    """Scores of the words met so far, up to a bounded number; most words of a text are among them."""

    LIMIT = 1 << 18

    def __init__(self, model: PieceModel):
        self.model = model
        self.index = HashIndex(np.zeros(0, np.uint64))
        self.scores = np.zeros((0, len(model.languages)))

    def of(self, data: np.ndarray, found: Words) -> np.ndarray:
        place = self.index.find(found.hashes)
        fresh = np.flatnonzero(place < 0)
        out = self.scores[place] if len(self.scores) else np.zeros((len(place), self.scores.shape[1]))
        hashes, first, back = np.unique(found.hashes[fresh], return_index=True, return_inverse=True)
        first = fresh[first]
        picked, offsets = gather(found.starts[first], found.ends[first] - found.starts[first])
        text = data[picked]
        parts = [
            word_scores(text[offsets[p[0]] : offsets[p[-1] + 1]], offsets[p] - offsets[p[0]], offsets[p + 1] - offsets[p[0]], self.model)
            for p in np.array_split(np.arange(len(first)), len(first) // 4096 + 1) if len(p)
        ]
        scores = np.concatenate([self.scores[:0], *parts])
        out[fresh] = scores[back]
        if len(self.index.keys) + len(hashes) <= self.LIMIT:
            keys = np.concatenate((self.index.keys, hashes))
            order = np.argsort(keys)
            self.index, self.scores = HashIndex(keys), np.concatenate((self.scores, scores))[order]
        return out


def _expected_pieces(data, starts, ends, language, count, model: PieceModel) -> np.ndarray:
    """Expected uses of each piece in each language, over the segmentations of counted words."""
    begin, size, word = _stretches(data, starts, ends)
    language, count = language[word], count[word]
    rows_all = np.arange(len(begin))
    steps = list(_lattice(data, begin, size, model.pieces))
    forward = np.zeros((MAX_STRETCH + 1, len(begin)))
    backward = np.zeros_like(forward)
    forward[0], backward[size, rows_all] = 1, 1
    for position, length, rows, piece in steps:
        forward[position, rows] += forward[position - length, rows] * model.weights[piece, language[rows]]
    whole = forward[size, rows_all]
    expected = np.zeros_like(model.weights)
    for position, length, rows, piece in reversed(steps):
        weight = model.weights[piece, language[rows]] * backward[position, rows]
        backward[position - length, rows] += weight
        use = forward[position - length, rows] * weight / whole[rows] * count[rows]
        np.add.at(expected, (piece, language[rows]), use)
    return expected


def fit(labelled: DataFrame, pieces: HashIndex, rounds: int = ROUNDS) -> PieceModel | None:
    """Fit piece probabilities on ``labelled(text, lang)``; ``None`` without a labelled text.

    The sample holds about ``SAMPLE_PER_LANGUAGE`` texts of each language.  Its
    words are counted on the cluster; each round sends back expected piece
    counts, one row per piece and language at most.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    keep = F.lit(False)
    for name, n in sizes.items():
        share = F.lit(min(1.0, SAMPLE_PER_LANGUAGE / n) * 2**30)
        keep = keep | ((F.col("lang") == name) & (F.pmod(F.xxhash64("text"), F.lit(2**30)) < share))
    counted = (
        labelled.where(keep).select("lang", F.explode(F.split(F.lower("text"), r"[\x20\x09-\x0D]+")).alias("word"))
        .where("word <> ''").groupBy("lang", "word").count().cache()
    )
    weights = np.full((len(pieces.keys), len(languages)), 1 / len(pieces.keys))
    for _ in range(rounds):
        model = PieceModel(languages, pieces, weights)
        rows = counted.mapInArrow(_expectation(model), "piece int, language int, uses double")
        uses = rows.groupBy("piece", "language").agg(F.sum("uses").alias("uses")).toArrow()
        expected = np.zeros_like(weights)
        expected[np.asarray(uses["piece"]), np.asarray(uses["language"])] = np.asarray(uses["uses"])
        expected += 0.05
        weights = expected / expected.sum(axis=0)
    counted.unpersist()
    return PieceModel(languages, pieces, weights)


def _expectation(model: PieceModel) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expected = np.zeros_like(model.weights)
        for batch in batches:
            language = np.asarray(pc.index_in(batch.column("lang"), pa.array(model.languages)))
            count = np.asarray(batch.column("count"))
            for block in blocks(batch.column("word"), 1 << 16):
                rows = slice(block.rows.start, block.rows.stop)
                expected += _expected_pieces(
                    block.data, block.offsets[:-1], block.offsets[1:], language[rows], count[rows], model
                )
        piece, k = np.nonzero(expected)
        yield pa.RecordBatch.from_arrays(
            [pa.array(piece.astype(np.int32)), pa.array(k.astype(np.int32)), pa.array(expected[piece, k])],
            ["piece", "language", "uses"],
        )

    return run


def _predict(model: PieceModel) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Scores(model)
        for batch in batches:
            totals = np.zeros((batch.num_rows, len(model.languages)))
            for block in blocks(batch.column("text")):
                found = words(block)
                scores = known.of(block.lower(), found)
                sums = np.concatenate((np.zeros((1, scores.shape[1])), np.cumsum(scores, axis=0)))[found.first]
                totals[block.rows.start : block.rows.stop] = np.diff(sums, axis=0)
            odds = np.exp(totals - totals.max(axis=1, keepdims=True))
            best = odds.argmax(axis=1)
            lettered = np.asarray(pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\p{L}"), False))
            names = pc.if_else(pa.array(lettered), pa.array(model.languages).take(pa.array(best)), "und")
            score = np.where(lettered, odds.max(axis=1) / odds.sum(axis=1), 0.0)
            columns = dict(zip(batch.schema.names, batch.columns, strict=True)) | {"lang_pred": names, "score": pa.array(score)}
            del columns["text"]
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return run


def identify(texts: DataFrame, model: PieceModel | None) -> DataFrame:
    """Replace the column ``text`` by ``lang_pred`` and ``score``, the probability of that language.

    A null text or one without a letter is ``und`` with score 0, and so is
    every text if there is no model.  Repeated rows are judged one by one.
    """
    rest = texts.drop("text")
    if model is None:
        return rest.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    schema = rest.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return texts.mapInArrow(_predict(model), schema)


def held_out(key: Column, folds: int = 5, fold: int = 0) -> Column:
    """Whether a key's checksum puts it in the fold kept for measuring accuracy."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the documents outside the held-out fold."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).withColumn("held_out", held_out(F.col("doc_id")))
    model = fit(docs.where("NOT held_out"), vocabulary())
    return identify(docs.select("doc_id", "held_out", "text"), model)
