"""Language, language model, personal data, benchmark copies, packing, sharding and web pages on small rows."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from mercato.llm.contamination import contaminated
from mercato.llm.hidden_markov import SEED_DOCUMENTS, _spread, score_texts
from mercato.llm.language import fit, held_out, identify, vocabulary
from mercato.llm.packing import CAPACITY, pack_documents
from mercato.llm.pii import find_personal_data, redact
from mercato.llm.sharding import assign, shard_records
from mercato.llm.wrappers import extract_text, main_tokens, tokens


@pytest.fixture(scope="module")
def documents(spark, test_data_root):
    return spark.read.parquet(f"{test_data_root}/sf0.01/documents.parquet")


def test_language_on_held_out_documents(spark, documents):
    docs = documents.withColumn("held_out", held_out(F.col("doc_id")))
    model = fit(docs.where("NOT held_out"), vocabulary())
    found = identify(docs.where("held_out").select("doc_id", "lang", "text"), model)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 3"), (None, "x" * 9000)], "score_of bigint, text string")
    assert [r.lang_pred == "und" for r in identify(odd, model).collect()] == [True, True, True, False]
    assert fit(docs.limit(0), vocabulary()) is None


def test_hidden_states_beat_word_frequencies_on_held_out_texts(documents):
    found = score_texts(documents.withColumn("held_out", held_out(F.col("doc_id"), 7, 2)))
    sums = found.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > sums[1]


def test_first_states_come_from_the_whole_training_set(spark):
    rows = spark.range(50_000).selectExpr("id AS doc_id", "id AS row")
    tenths = [n for _, n in _spread(rows, 50_000).groupBy(F.expr("row DIV 5000")).count().collect()]
    assert len(tenths) == 10 and min(tenths) > SEED_DOCUMENTS / 20 and sum(tenths) < 1.2 * SEED_DOCUMENTS
    assert _spread(rows.limit(50), 50).count() == 50


def test_scores_of_odd_texts(spark):
    rows = [(1, "a b a", False), (1, "a b a", False), (2, None, True), (3, "c", True)]
    found = score_texts(spark.createDataFrame(rows, "doc_id bigint, text string, held_out boolean")).orderBy("doc_id").collect()
    # Training tokens: a 4, b 2, end 2; three types.
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in found] == [(4, 4, 8), (4, 4, 8), (1, 1, 8), (2, 1, 8)]
    assert found[2].base_score == pytest.approx(math.log10(3 / 12))
    assert all(r.score < 0 for r in found)


def test_personal_data_spans_and_redaction(spark):
    # Made-up contact data with valid checksums.
    text = "é mail a.b@c.org, card 4111 1111 1111 1111 or 4111 1111 1111 1112, ip 10.0.0.1 300.1.1.1 tel +49 (30) 123456-78 DE89 3704 0044 0532 0130 00"
    rows = spark.createDataFrame([(text, 1), (None, 2), ("", 3), ("x" * 50000 + "@", 4), ("7" * 20000, 5)], "text string, found_at int")
    found = {r.found_at: [(s.kind, text[s.start : s.end]) for s in r.found] for r in find_personal_data(rows).collect()}
    assert found[1] == [
        ("email", "a.b@c.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 123456-78"),
        ("iban", "DE89 3704 0044 0532 0130 00"),
    ]
    assert [found[i] for i in (2, 3, 4, 5)] == [[]] * 4
    masked = redact(rows.where("found_at = 1")).first().text
    assert "<EMAIL>" in masked and "<IBAN>" in masked and "10.0.0.1" not in masked and "300.1.1.1" in masked


def test_benchmark_copies_are_found_also_when_edited(spark):
    rng = random.Random(5)
    words = [f"t{i}" for i in range(500)]
    item = rng.choices(words, k=40)
    edited = [*item[:12], "new", *item[12:20], *item[22:]]
    noise = lambda: rng.choices(words, k=60)
    docs = [(1, noise() + item + noise()), (2, noise() + edited + noise()), (3, noise()), (4, noise() + item[:15] + noise())]
    rows = [(i, " ".join(w)) for i, w in docs] + [(5, None), (6, "")]
    benchmark = spark.createDataFrame([(9, " ".join(item)), (10, None), (11, "t1 t2")], "item_id bigint, text string")
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r for r in contaminated(frame, benchmark).collect()}
    assert set(found) == {1, 2} and found[1].similarity == 1 and found[1].last_word == 99 and found[2].similarity < 1
    assert contaminated(frame, benchmark.limit(0)).count() == 0


def test_benchmark_copies_with_edits_all_over_are_found(spark):
    item = [f"t{i}" for i in range(38)]
    edited = [f"new{i}" if i % 6 == 5 else w for i, w in enumerate(item)]
    benchmark = spark.createDataFrame([(9, " ".join(item))], "item_id bigint, text string")
    rows = [(1, " ".join(["before", *edited, "after"])), (2, " ".join(item)), (3, " ".join(item[:20]))]
    for docs in (rows[:1], rows):
        found = contaminated(spark.createDataFrame(docs, "doc_id bigint, text string"), benchmark).collect()
        similarity = {r.doc_id: r.similarity for r in found}
        assert similarity == {i: s for i, s in ((1, pytest.approx(58 / 76)), (2, 1)) if i <= len(docs)}


def test_benchmark_copies_match_exhaustive_alignment_of_items_that_open_alike(spark):
    rng = random.Random(8)
    word = lambda: f"w{rng.randrange(5000)}"
    opening = "which of the following".split()
    items = [opening + [word() for _ in range(rng.randint(4, 40))] for _ in range(60)]
    docs = []
    for i in range(60):
        copy = [word() if rng.random() < rng.choice([0, 0.05, 0.15]) else w for w in items[i]]
        docs.append([word() for _ in range(30)] + opening + [word() for _ in range(30)] + (copy if i % 2 else []) + [word()])

    def score(item, text):
        above, best = [0] * (len(text) + 1), 0
        for a in item:
            row = [0]
            for j, b in enumerate(text):
                row.append(max(0, above[j] + (2 if a == b else -1), above[j + 1] - 1, row[j] - 1))
            above, best = row, max(best, *row)
        return best / (2 * len(item))

    expected = {(d, i): s for d, text in enumerate(docs) for i, item in enumerate(items) if (s := score(item, text)) >= 0.75}
    frame = lambda rows, name: spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], f"{name} bigint, text string")
    found = contaminated(frame(docs, "doc_id"), frame(items, "item_id")).collect()
    assert len(expected) > 20 and {(r.doc_id, r.item_id): r.similarity for r in found} == pytest.approx(expected)


def test_packing_keeps_copies_of_one_cluster_and_source_apart(spark):
    # 60 small pieces of four sources would fit two sequences; each source and each pair of equal texts needs its own.
    rows = [(i, "same words again" if i % 15 == 0 else f"text {i}", f"s{i % 4}") for i in range(60)]
    found = pack_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    held = {}
    for r in found:
        held.setdefault(r.bin_id, []).append(rows[r.doc_id])
    assert sum(map(len, held.values())) == 60
    for parts in held.values():
        assert len({text for _, text, _ in parts}) == len(parts)


def test_packing_keeps_all_words_and_constraints(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(["w"] * rng.randint(1, 900)) + f" {i % 50}", f"s{i % 3}") for i in range(400)]
    rows += [(900, "long " * 5000, "s0"), (901, None, None), (902, "", "s1")]
    found = pack_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    words = {i: len((t or "").split()) for i, t, _ in rows}
    for i in words:
        own = sorted((r.first_word, r.n_words) for r in found if r.doc_id == i)
        assert sum(n for _, n in own) == words[i] and own[0][0] == 0
    bins = {}
    for r in found:
        if r.bin_id != -1:
            bins.setdefault(r.bin_id, []).append((r.start, r.n_words))
    for parts in bins.values():
        end = 0
        for start, n in sorted(parts):
            assert start == end
            end += n
        assert end <= CAPACITY


def test_shards_are_even_gapless_and_move_little(spark, tmp_path):
    rows = [(i, f"text {i}" * (i % 40)) for i in range(3000)] + [(9000 + i, "copy" * 50) for i in range(3000)] + [(None, None)]
    found = shard_records(spark.createDataFrame(rows, "doc_id bigint, text string"), str(tmp_path / "map"), shards=8).collect()
    shards = {}
    for r in found:
        shards.setdefault(r.shard, []).append(r)
    assert len(found) == len(rows) and len(shards) == 8
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    sizes = [sum(r["size"] for r in s) for s in shards.values()]
    assert max(sizes) < 1.05 * min(sizes)
    weights = {i: 10 for i in range(800)}
    before = assign(weights, 8)
    after = assign(weights, 9, before)
    assert sum(before[s] != after[s] for s in weights) <= 100


def test_page_text_without_surroundings(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>';</script></head><body><nav><ul>{menu}</ul></nav>"
        "<div class='ad'>Buy</div><article><h1>A &amp; B</h1>{body}</article><div id=comments>No</div><footer>F</footer></body></html>"
    )
    menu = lambda n: "".join(f"<li><a href='{i}'>{i}</a></li>" for i in range(n))
    rows = [
        (i, "https://h.example/x", page.format(menu=menu(i + 1), body=f"<p>one<b> {i}</b>\n two</p>" * (i + 1))) for i in range(5)
    ]
    rows += [(7, None, None), (8, "https://h.example/y", ""), (9, "https://h.example/z", "plain <b>te</b>xt")]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found == {i: " ".join(["A & B", *[f"one {i} two"] * (i + 1)]) for i in range(5)} | {7: "", 8: "", 9: "plain text"}


@pytest.mark.parametrize(
    "page",
    [
        "<body class='has-sidebar'><article>{}</article></body>",
        "<body><div class='content with-sidebar'><article>{}</article></div></body>",
        "<body><div class='content with-sidebar'>{}</div></body>",
        "<body><div class='sidebar-left'><main class='social'>{}</main></div></body>",
        "<body><article class='post comments-open'>{}</article><div id='comments'><article>No</article></div></body>",
    ],
)
def test_class_words_do_not_hide_the_article(page):
    found = tokens(page.format("<p>One</p><div class='share'>No</div><p>two</p>"))
    main = main_tokens([s for s, _ in found])
    assert [t for (s, t), inside in zip(found, main, strict=True) if s == "#" and inside] == ["One", "two"]


def plain_spans(text):
    """Spans of the four base kinds by plain regular expressions and checks."""
    digits = lambda m: re.sub("[^0-9]", "", m)

    def luhn(m):
        own = [int(c) for c in reversed(digits(m))]
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(own)]
        return 13 <= len(own) <= 19 and sum(doubled) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [
        (kind, m.start(), m.end())
        for kind, (pattern, valid) in kinds.items() for m in re.finditer(pattern, text or "") if valid(m.group())
    ]


def test_base_spans_equal_plain_regular_expressions(documents):
    found = find_personal_data(documents.select("doc_id", "text")).collect()
    assert sum(len(r.found) for r in found) > 50
    for r in found:
        assert [(s.kind, s.start, s.end) for s in r.found if s.kind != "iban"] == plain_spans(r.text), r.doc_id
