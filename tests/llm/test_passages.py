"""Removal of repeated passages against a byte-by-byte search."""

import random

import numpy as np
import pyarrow as pa

from mercato.llm import passages


def brute(rows):
    seen, out = set(), {}
    for key, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        kept = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        out[key] = (len(data), sum(gone), len([p for p in bytes(gone).split(b"\0") if p]), kept)
    return out


def corpus():
    rng = random.Random(3)
    text = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    shared = [text(n) for n in (95, 100, 101, 180, 400)]
    rows = [(i, text(rng.randint(0, 150)) + rng.choice(shared) + text(rng.randint(0, 150))) for i in range(60)]
    return rows + [(100, None), (101, ""), (102, "x" * 500), (103, rows[0][1]), (104, text(60) + "x" * 300)]


def test_matches_brute_force(spark):
    rows = corpus()
    frame = spark.createDataFrame([*rows, rows[5]], "doc_id bigint, text string")
    found = passages.remove_repeated_passages(frame).collect()
    assert len(found) == len(rows) + 1
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == brute(rows)
    assert passages.remove_repeated_passages(frame.limit(0)).count() == 0


def test_large_groups_compare_windows_by_hash(monkeypatch):
    """The same bytes go when every anchor counts as too common for one transform."""
    rows = corpus()
    docs = pa.table({"doc_id": pa.array([r[0] for r in rows]), "text": [r[1] for r in rows]})
    results = []
    for limit in (passages.GROUP_LIMIT, 1):
        monkeypatch.setattr(passages, "GROUP_LIMIT", limit)
        runs = passages._repeated_runs(iter([*passages._runs(docs.to_batches())]))
        located = passages._with_bytes(docs, pa.Table.from_batches([*runs]))
        found = pa.Table.from_batches([*passages._later_windows(located.combine_chunks().to_batches())])
        results.append(passages._without(docs, found).to_pydict())
    assert results[0] == results[1]
    assert sum(results[0]["n_removed"]) == sum(r[1] for r in brute(rows).values())


def test_equal_prefixes_groups_equal_windows():
    strings = [b"abcabcabcx", b"zabcabcy", b"abcab"]
    offsets = np.cumsum([0, *map(len, strings)])
    at, group = passages.equal_prefixes(np.frombuffer(b"".join(strings), np.uint8), offsets, 5)
    windows = {}
    for position, g in zip(at.tolist(), group.tolist(), strict=True):
        windows.setdefault(g, set()).add(b"".join(strings)[position : position + 5])
    assert all(len(w) == 1 for w in windows.values())
    assert len(windows) == len({s[i : i + 5] for s in strings for i in range(len(s) - 4)})
