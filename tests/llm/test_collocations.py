"""Collocations against plain counting on small random texts, with odd rows among them."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from mercato.llm import collocations as module
from mercato.llm.collocations import collocations


def _brute_force(rows, least, longest, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    found = {}
    for (lang, words), a in counts.items():
        if len(words) < 2 or a < least:
            continue
        n = totals[lang]
        score, k = min(
            (1000 * a * n // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))
        )
        found[lang, words] = (score, a, counts[lang, words[:k]], counts[lang, words[k:]], n)
    inside = {
        (lang, words[i : i + size])
        for (lang, words), (_, a, *_) in found.items()
        for size in range(2, len(words))
        for i in range(len(words) - size + 1)
        if a >= counts[lang, words[i : i + size]]
    }
    out = []
    for lang in totals:
        own = [(-v[0], -v[1], " ".join(w).encode(), v) for (x, w), v in found.items() if x == lang and (x, w) not in inside]
        out += [(lang, i + 1, p.decode(), v[1], v[2], v[3], v[4], v[0]) for i, (_, _, p, v) in enumerate(sorted(own)[:top])]
    return sorted(out)


@pytest.mark.parametrize("most_bits", [27, 6])
def test_equal_to_plain_counts(spark, monkeypatch, most_bits):
    # A full bit table only costs time.
    monkeypatch.setattr(module, "MOST_BITS", most_bits)
    monkeypatch.setattr(module, "BLOCK_BYTES", 500)
    rng = random.Random(most_bits)
    words = ["a", "A", "é", "and", "so", "on", "x1", "Ü", "of", "the"]
    rows = [
        (rng.choice(["en", "de", None, "und"]), "".join(rng.choice(words) + rng.choice([" "] * 7 + ["\t ", ", ", "\n"]) for _ in range(rng.randint(0, 60))))
        for _ in range(300)
    ]
    rows += [("en", None), ("en", ""), ("fr", None), ("en", " ,. \n"), ("de", "and so on " * 2000)] + [("en", "Once upon a time!")] * 30
    table = spark.createDataFrame([(*r, 0) for r in rows], "lang string, text string, size int").repartition(5)
    found = [tuple(r) for r in collocations(table, 20, 4, 40).collect()]
    expected = _brute_force(rows, 20, 4, 40)
    assert ("en", "once upon a time") in {(r[0], r[2]) for r in found}
    assert not {"once upon", "upon a time"} & {r[2] for r in found}
    assert sorted(found) == expected


def test_large_counts_stay_exact(spark, monkeypatch):
    # Made-up counts of a very large corpus, where products of three counts need more than 64 bits.
    a, l, r, n = 3_000_000_019, 4_000_000_007, 5_000_000_029, 17_000_000_000_033
    rows = [("en", "", 0, n), ("en", "x", 1, l), ("en", "y", 1, r), ("en", "x y", 2, a)]
    counts = spark.createDataFrame(rows, "lang string, phrase string, size int, f bigint")
    monkeypatch.setattr(module, "phrase_counts", lambda *_: counts)
    row = collocations(None).first()
    assert row.score == 1000 * a * n // (l * r) and np.log2(1000.0 * a * n) > 64


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
