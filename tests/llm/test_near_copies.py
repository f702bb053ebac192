"""Groups of near copies among texts and vectors, against brute force."""

import math
import random
import re

import numpy as np
import pyarrow as pa

from corpus_pipeline import keep_one_of_near_copies
from mercato.llm.graph import components
from mercato.llm.minhash import near_duplicates
from mercato.llm.vectors import COSINE, WINDOW, _orders, near_duplicate_vectors, passes


def groups(ids, linked):
    """Smallest reachable id of every id."""
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert found == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 130)}


def test_near_duplicate_texts_match_brute_force(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(3000)]
    texts = []
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(30, 200))
        for edits in (0, 0, 1, 2, 4, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [None, "", " \t ", "One two", "one  TWO", "one two three", texts[0].upper()]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    sets = {i: shingles(t) for i, t, _ in rows}
    linked = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    expected = groups(sets, linked)
    frame = spark.createDataFrame([*rows, rows[3], (None, "one two", "x")], "doc_id bigint, text string, band string")
    found = near_duplicates(frame).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found if r.doc_id is not None} == {
        i: (len(sets[i]), expected[i], expected[i] == i) for i in sets
    }
    assert len(found) == len(rows) + 1 and all(r.kept for r in found if r.doc_id is None)
    assert near_duplicates(frame.limit(0)).count() == 0


def test_large_group_of_edited_copies_matches_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    base = rng.choices(words, k=204)
    sets, rows = {}, []
    for i in range(400):
        copy = list(base)
        for place in rng.sample(range(204), rng.randint(2, 6)):
            copy[place] = rng.choice(words)
        rows.append((i, " ".join(copy)))
        sets[i] = shingles(rows[-1][1])
    linked = [(a, b) for a in sets for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = groups(sets, linked)
    assert 10 < len(set(expected.values())) < 300
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == expected


def test_different_texts_of_one_id_stay(spark):
    rows = [(1, "one two three"), (5, "one two three"), (5, "four five six"), (5, "four five six"), (5, "seven"), (None, "x")]
    found = keep_one_of_near_copies(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert sorted(map(tuple, found.collect()), key=str) == sorted({rows[0], rows[2], rows[4], rows[5]}, key=str)


def test_near_duplicate_vectors_match_brute_force(spark):
    rng = random.Random(2)
    rows = []
    for label in (1, 2):
        for _ in range(15):
            base = [rng.gauss(0, 1) for _ in range(16)]
            for spread in (0, 0.05, 0.2, 0.4):
                rows.append((len(rows), [x + rng.gauss(0, spread) for x in base], label))
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, *rows[0][1][1:]], [math.inf] * 16, rows[0][1][:8]]
    usable = list(rows)
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]

    def near(a, b):
        dot = sum(x * y for x, y in zip(a, b, strict=True))
        return dot / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b)) >= 0.93

    linked = [(a[0], b[0]) for a in usable for b in usable if a[0] < b[0] and a[2] == b[2] and near(a[1], b[1])]
    expected = groups([r[0] for r in rows], linked)
    degree = {i: sum(i in pair for pair in linked) for i in expected}
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = near_duplicate_vectors(frame).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (degree[i], expected[i]) for i in expected}
    assert near_duplicate_vectors(frame.limit(0)).count() == 0


def test_passes_bring_all_pairs_of_a_large_label_together():
    rng, n, pairs = np.random.default_rng(4), 200_000, 5000
    unit = lambda v: v / np.linalg.norm(v, axis=1)[:, None]
    rows = unit(rng.standard_normal((n, 64)))
    first, other = rows[:pairs], rows[pairs : 2 * pairs]
    across = unit(other - (first * other).sum(axis=1)[:, None] * first)
    rows[pairs : 2 * pairs] = COSINE * first + math.sqrt(1 - COSINE**2) * across
    batch = pa.record_batch({"embedding": pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), 64).cast(pa.list_(pa.float64()))})
    met = np.zeros(pairs, bool)
    for order in _orders(passes(n))(iter([batch])):
        place = np.empty(n, np.int64)
        place[np.argsort(np.asarray(order.column("bits")))] = np.arange(n)
        met |= abs(place[:pairs] - place[pairs : 2 * pairs]) <= WINDOW
    assert met.all()
