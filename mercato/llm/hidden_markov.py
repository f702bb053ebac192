"""Text scores from a hidden Markov language model.

Latent states emit word classes: frequent words have a class of their own, the
others share one by their last letters.  Baum-Welch counts are added up over
all partitions of the training texts, and a scaled forward recursion gives the
exact likelihood of each text.  Word counts cover the whole training corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.graph import saved
from mercato.llm.language import held_out
from mercato.llm.lookup import HashIndex
from mercato.llm.words import blocks, gather, mix, words
from mercato.sources.tables import table_path

STATES = 6
ROUNDS = 3
#: Frequent words whose counts every task holds; the counts of the others are joined.
HEAD = 1 << 18
#: The most frequent of them, each a class of its own, and the classes that the rest share.
OWN_CLASS, SHARED_CLASSES = 3000, 500
CLASSES = OWN_CLASS + SHARED_CLASSES + 1
END_CLASS = CLASSES - 1
#: Documents whose classes give the states their first shape.
SEED_DOCUMENTS = 2000
#: Training reads texts in pieces of so many tokens, which run side by side; scoring never cuts a text.
TRAINING_PIECE = 512


@dataclass
class Vocabulary:
    """Counts of frequent words and the class of each."""

    index: HashIndex
    counts: np.ndarray
    classes: np.ndarray


@dataclass
class States:
    """Start, transition and emission probabilities of the latent states."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def _shared_class(data: np.ndarray, ends: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Class of a less frequent word, from its last two bytes."""
    last = data[ends - 1].astype(np.uint64) << np.uint64(8) | data[np.maximum(ends - 2, starts)].astype(np.uint64)
    return (OWN_CLASS + mix(last) % np.uint64(SHARED_CLASSES)).astype(np.int16)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of the partition with their counts and shared class."""
    parts: list[tuple[np.ndarray, ...]] = []

    def merged() -> tuple[np.ndarray, ...]:
        hashes, counts, kinds = (np.concatenate(c) for c in zip(*parts, strict=True))
        order = np.argsort(hashes)
        fresh = np.flatnonzero(np.diff(hashes[order], prepend=hashes[order][:1] + np.uint64(1)))
        return hashes[order][fresh], np.add.reduceat(counts[order], fresh), kinds[order][fresh]

    for batch in batches:
        for block in blocks(batch.column("text")):
            found = words(block)
            if len(found.hashes):
                kinds = _shared_class(block.lower(), found.ends, found.starts)
                parts.append((found.hashes, np.ones(len(kinds), np.int64), kinds))
            if sum(len(p[0]) for p in parts) > 1 << 22:
                parts = [merged()]
    if parts:
        columns = merged()
        for low in range(0, len(columns[0]), 1 << 16):
            part = [pa.array(c[low : low + (1 << 16)]) for c in (columns[0].view(np.int64), *columns[1:])]
            yield pa.RecordBatch.from_arrays(part, ["word", "count", "class"])


def _encode(vocabulary: Vocabulary) -> Callable:
    """Classes of each text in order, its frequent words summed up, and the hashes of its other words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                found = words(block)
                place = vocabulary.index.find(found.hashes)
                rare = np.flatnonzero(place < 0)
                kinds = vocabulary.classes[place]
                kinds[rare] = _shared_class(block.lower(), found.ends[rare], found.starts[rare])
                log = np.log10(vocabulary.counts[place] + 1.0)
                log[rare] = 0
                shared = (kinds >= OWN_CLASS) & (place >= 0)
                sums = lambda x: np.diff(np.concatenate(([0], np.cumsum(x)))[found.first])
                rows = block.rows
                offsets = (found.first * 2).astype(np.int32)
                buffers = [None, pa.py_buffer(offsets), pa.py_buffer(kinds.astype(np.int16))]
                tail = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(rare, found.first).astype(np.int32)), pa.array(found.hashes[rare].view(np.int64))
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(rows.start, len(rows)),
                        batch.column("held_out").slice(rows.start, len(rows)),
                        pa.array(found.counts + 1), pa.array(sums(place >= 0)),
                        pa.array(sums(log)), pa.array(sums(np.where(shared, log, 0.0))),
                        pa.Array.from_buffers(pa.binary(), len(rows), buffers), tail,
                    ],
                    ["doc_id", "held_out", "n_tokens", "head_known", "head_log", "head_shared_log", "classes", "rare"],
                )

    return run


ENCODED = (
    "doc_id bigint, held_out boolean, n_tokens bigint, head_known bigint, head_log double, "
    "head_shared_log double, classes binary, rare array<bigint>"
)


def _sequences(column: pa.Array, limit: int = 1 << 21) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Class sequences with their end class, longest first: (rows, lengths, starts, classes)."""
    for block in blocks(column, limit):
        rows = np.array(block.rows)
        lengths = np.diff(block.offsets) // 2 + 1
        starts = np.concatenate(([0], np.cumsum(lengths)))
        classes = np.full(starts[-1], END_CLASS, np.int64)
        picked, _ = gather(starts[:-1], lengths - 1)
        classes[picked] = np.ascontiguousarray(block.data).view(np.int16)
        order = np.argsort(-lengths, kind="stable")
        yield rows[order], lengths[order], starts[:-1][order], classes


def _forward(
    states: States, lengths: np.ndarray, starts: np.ndarray, classes: np.ndarray, keep: bool = False
) -> tuple[np.ndarray, list]:
    """Scaled forward recursion over many texts in step: (ln likelihoods, state weights per step if kept)."""
    emit = np.ascontiguousarray(states.emit.T)
    likelihood = np.zeros(len(lengths))
    active = np.searchsorted(-lengths, -np.arange(int(lengths.max(initial=0))), "left")
    steps, alpha = [], None
    for step, n in enumerate(active.tolist()):
        alpha = np.broadcast_to(states.start, (n, STATES)) if step == 0 else alpha[:n] @ states.move
        alpha = alpha * emit[classes[starts[:n] + step]]
        scale = alpha.sum(axis=1)
        alpha = alpha / scale[:, None]
        likelihood[:n] += np.log(scale)
        if keep:
            steps.append((alpha, scale))
    return likelihood, steps


def _expected(states: States, lengths: np.ndarray, starts: np.ndarray, classes: np.ndarray, sums: States) -> None:
    """Add the expected starts, moves and emissions of some texts to ``sums``."""
    _, steps = _forward(states, lengths, starts, classes, keep=True)
    emit = np.ascontiguousarray(states.emit.T)
    weights = np.empty((len(classes), STATES))
    beta = np.ones((0, STATES))
    for step in range(len(steps) - 1, -1, -1):
        alpha, _ = steps[step]
        ahead = beta
        beta = np.ones_like(alpha)
        if len(ahead):
            n = len(ahead)
            coming = emit[classes[starts[:n] + step + 1]] * ahead / steps[step + 1][1][:, None]
            beta[:n] = coming @ states.move.T
            sums.move += states.move * (alpha[:n].T @ coming)
        weights[starts[: len(alpha)] + step] = alpha * beta
    sums.start += weights[starts].sum(axis=0)
    for k in range(STATES):
        sums.emit[k] += np.bincount(classes, weights[:, k], CLASSES)


def _baum_welch(states: States) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = States(np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((STATES, CLASSES)))
        for batch in batches:
            for _, lengths, starts, classes in _sequences(batch.column("classes")):
                pieces = -(-lengths // TRAINING_PIECE)
                nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                left = np.repeat(lengths, pieces) - nth * TRAINING_PIECE
                order = np.argsort(-np.minimum(left, TRAINING_PIECE), kind="stable")
                begin = (np.repeat(starts, pieces) + nth * TRAINING_PIECE)[order]
                _expected(states, np.minimum(left, TRAINING_PIECE)[order], begin, classes, sums)
        # One row per state and column: its start, then its moves, then its emissions.
        flat = np.concatenate([sums.start[:, None], sums.move, sums.emit], axis=1)
        state, column = np.nonzero(flat)
        yield pa.RecordBatch.from_arrays(
            [pa.array(state.astype(np.int32)), pa.array(column.astype(np.int32)), pa.array(flat[state, column])],
            ["state", "column", "weight"],
        )

    return run


def _normalised(flat: np.ndarray) -> States:
    flat = flat + 0.01
    start, move, emit = flat[:, 0], flat[:, 1 : STATES + 1], flat[:, STATES + 1 :]
    return States(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=1, keepdims=True))


def _first_states(sample: pa.Table) -> States:
    """States shaped by clusters of sampled documents with alike class counts."""
    rng = np.random.default_rng(0)
    flat = np.ones((STATES, CLASSES + STATES + 1))
    flat[:, 1 : STATES + 1] += 50 * np.eye(STATES)
    rows = [np.frombuffer(x.as_buffer(), np.int16) for c in sample["classes"].chunks for x in c if len(x.as_buffer())]
    if rows:
        counts = np.stack([np.bincount(r, minlength=CLASSES) for r in rows]).astype(float)
        shares = np.sqrt(counts / counts.sum(axis=1, keepdims=True))
        centres = shares[[0]]
        while len(centres) < STATES:  # each further centre is the document least like those before
            centres = np.concatenate((centres, shares[[np.argmin((shares @ centres.T).max(axis=1))]]))
        for _ in range(10):
            own = np.argmax(shares @ centres.T, axis=1)
            for k in range(STATES):
                if (own == k).any():
                    centres[k] = shares[own == k].mean(axis=0)
            centres /= np.linalg.norm(centres, axis=1, keepdims=True)
        for k in range(STATES):
            flat[k, STATES + 1 :] += counts[own == k].sum(axis=0)
    flat[:, STATES + 1 :] *= rng.uniform(0.8, 1.2, (STATES, CLASSES))
    return _normalised(flat)


def _score(states: States) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros(batch.num_rows)
            for rows, lengths, starts, classes in _sequences(batch.column("classes")):
                out[rows], _ = _forward(states, lengths, starts, classes)
            keep = [n for n in batch.schema.names if n != "classes"]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in keep], pa.array(out / np.log(10))], [*keep, "states_log"])

    return run


def _head(counts: DataFrame) -> tuple[dict[str, np.ndarray], int, dict[int, tuple[int, int]]]:
    """Frequent words, how many have a class of their own, and (tokens, types) of each shared class.

    The words above a count are taken, the lowest step of a logarithmic scale
    at which they are at most ``HEAD``.
    """
    step = F.floor(F.log2("count") * 8)
    steps = counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    sizes = np.cumsum([r["count"] for r in steps])
    taken = int(np.searchsorted(sizes, HEAD, "right"))
    table = counts.where(step >= steps[taken - 1]["step"]).toArrow() if taken else counts.limit(0).toArrow()
    head = {n: np.concatenate([np.zeros(0, t), *map(np.asarray, table[n].chunks)]).astype(t)
            for n, t in (("word", np.int64), ("count", np.int64), ("class", np.int16))}
    head["word"] = head["word"].view(np.uint64)
    top = np.lexsort((head["word"], -head["count"]))[:OWN_CLASS]
    totals = counts.groupBy("class").agg(F.sum("count").alias("n"), F.count("*").alias("types")).collect()
    shared = {r["class"]: (r["n"], r["types"]) for r in totals}
    for kind, n in zip(head["class"][top].tolist(), head["count"][top].tolist(), strict=True):
        shared[kind] = (shared[kind][0] - n, shared[kind][1] - 1)
    head["class"][top] = np.arange(len(top))
    return head, len(top), shared


def _spread(rows: DataFrame, total: int) -> DataFrame:
    """About ``SEED_DOCUMENTS`` of ``total`` rows, chosen by a hash from all of them, however they are ordered."""
    share = min(1.0, SEED_DOCUMENTS / max(1, total))
    return rows.where(F.pmod(F.xxhash64("doc_id", "row"), F.lit(1 << 40)) < F.lit(int(share * (1 << 40))))


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every row of ``docs(doc_id, text, held_out)``, learning from those not held out.

    Returns (doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score).  Tokens are the words and one end.  ``base_score`` is the log10
    probability under add-one word frequencies; ``score`` that of the hidden
    Markov model: the class sequence, times each word's share of its class,
    with add-one counts and one share for all unknown words.  A null text is
    an empty one; rows are scored one by one, whatever their ids.
    """
    docs = docs.select("doc_id", "text", "held_out")
    training = docs.where("NOT held_out")
    counts = saved(
        training.select("text").mapInArrow(_count_words, "word bigint, count bigint, class smallint")
        .groupBy("word").agg(F.sum("count").alias("count"), F.min("class").alias("class"))
    )
    ends = training.count()
    head, own, shared = _head(counts)
    order = np.argsort(head["word"])
    # The last entry stands for words outside the index.
    vocabulary = Vocabulary(
        HashIndex(head["word"]), np.append(head["count"][order], 0), np.append(head["class"][order], np.int16(0))
    )
    tokens = int(head["count"][head["class"] < OWN_CLASS].sum()) + sum(n for n, _ in shared.values()) + ends
    types = own + sum(n for _, n in shared.values()) + (ends > 0)

    encoded = saved(docs.mapInArrow(_encode(vocabulary), ENCODED).withColumn("row", F.monotonically_increasing_id()))
    learning = encoded.where("NOT held_out")
    states = _first_states(_spread(learning, ends).select("classes").toArrow())
    learning = learning.select("classes")
    for _ in range(ROUNDS):
        sums = learning.mapInArrow(_baum_welch(states), "state int, column int, weight double")
        table = sums.groupBy("state", "column").agg(F.sum("weight").alias("weight")).toArrow()
        flat = np.zeros((STATES, CLASSES + STATES + 1))
        if table.num_rows:
            flat[np.asarray(table["state"]), np.asarray(table["column"])] = np.asarray(table["weight"])
        states = _normalised(flat)

    # A shared class is one event of the states; a word is then drawn from it by its add-one count.
    within = np.zeros(CLASSES)
    for k in range(OWN_CLASS, END_CLASS):
        within[k] = np.log(sum(shared.get(k, (0, 0))) + 1)
    states = replace(states, emit=states.emit * np.exp(-within))

    rare = (
        encoded.select("row", F.explode("rare").alias("word")).join(counts, "word")
        .groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("count") + 1)).alias("rare_log"))
    )
    scored = encoded.drop("rare").mapInArrow(
        _score(states),
        "doc_id bigint, held_out boolean, n_tokens bigint, head_known bigint, head_log double, "
        "head_shared_log double, row bigint, states_log double",
    )
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    end_known, end_log = int(ends > 0), float(np.log10(ends + 1))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("head_known") + F.coalesce("rare_known", F.lit(0)) + end_known).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("head_log") + rare_log + end_log - F.col("n_tokens") * float(np.log10(tokens + types + 1))).alias("base_score"),
        (F.col("states_log") + F.col("head_shared_log") + rare_log).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language model scores of all documents, learnt from those outside the held-out fold."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return score_texts(docs.withColumn("held_out", held_out(F.col("doc_id"), 7, 2)))
