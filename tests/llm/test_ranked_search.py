"""Ranked search against scoring every document, on small random texts with odd rows and many equal scores."""

import math
import random
import re
from collections import Counter

import pytest

from mercato.llm import ranked_search as module
from mercato.llm.ranked_search import benchmark_neighbours, best_documents


def _terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def _brute_force(docs, queries, top):
    counts = [(i, Counter(_terms(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    number, length = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in queries:
        found = []
        for i, c in counts:
            m = 25 + 75 * c.total() * number // length
            score = sum(
                math.floor(1000 * math.log((2 * number + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in _terms(text) if t in c
            )
            if score:
                found.append((-score, i is None, i))
        out += [(item, rank + 1, i, -s) for rank, (s, _, i) in enumerate(sorted(found, key=lambda f: (f[0], f[1], f[2] or 0))[:top])]
    return out


@pytest.mark.parametrize("segment", [1 << 19, 40])
def test_equal_to_scoring_every_document(spark, monkeypatch, segment):
    monkeypatch.setattr(module, "SEGMENT_POSTINGS", segment)
    monkeypatch.setattr(module, "QUERIES_PER_PASS", 25)
    rng = random.Random(segment)
    words = [chr(97 + i % 26) * (1 + i // 26) for i in range(60)] + ["É", "x_y", "don't", "A1"]
    text = lambda n: "".join(rng.choice(words[: rng.choice([5, 64])]) + rng.choice([" ", "-", ".\n"]) for _ in range(rng.randint(0, n)))
    docs = [(rng.choice([i, i, 7]), text(30)) for i in range(400)]
    docs += [(500, None), (501, ""), (502, "?!"), (None, "a b c"), (503, "a é " * 5000)] + [(600 + i, "aa bb cc") for i in range(30)]
    queries = [(i, text(12)) for i in range(40)] + [(90, None), (91, ""), (92, "aa aa BB"), (93, "unknown")]
    rng.shuffle(docs)
    tables = [spark.createDataFrame([(*r, 1) for r in rows], f"{key} bigint, text string, n int") for rows, key in ((docs, "doc_id"), (queries, "item_id"))]
    found = best_documents(tables[0].repartition(3), tables[1], 5)
    assert sorted(map(tuple, found.collect())) == sorted(_brute_force(docs, queries, 5))


def test_neighbours_of_benchmark_items(spark, sf0001):
    read = lambda name, key: [(r[key], r.text) for r in spark.read.parquet(f"{sf0001}/{name}.parquet").collect()]
    found = sorted(map(tuple, benchmark_neighbours(spark, sf0001).collect()))
    assert found == sorted(_brute_force(read("documents", "doc_id"), read("benchmark", "item_id"), 10))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    queries = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert best_documents(docs, queries).count() == 0
    assert best_documents(queries.withColumnRenamed("item_id", "doc_id"), queries.limit(0)).count() == 0
