"""Pipeline stages leave the columns of the documents as they are."""

import random
from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F


def test_language_stage_keeps_columns_that_share_a_name_with_its_own(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select(
        "*", F.lit(0.123).alias("score"), F.lit("mine").alias("lang_pred"), F.col("doc_id").alias("row")
    )
    # made-up rows: one without a language, one without letters, one without text
    odd = [(900_001, "the and of that with this for the reason", None), (900_002, "12 + 3", "en"), (900_003, None, "en")]
    odd = spark.createDataFrame(odd, "doc_id bigint, text string, lang string").select(
        *[F.col(c) if c in ("doc_id", "text", "lang") else F.lit(None).cast(docs.schema[c].dataType).alias(c) for c in docs.columns]
    )
    kept = corpus_pipeline.keep_known_language(spark, docs.unionByName(odd), sf0001)
    assert kept.columns == docs.columns
    rows = {r.doc_id: r for r in kept.collect()}
    assert rows[900_001].lang == "en" and not {900_002, 900_003} & set(rows)
    before = {r.doc_id: r for r in docs.collect()}
    assert len(rows) > 0.9 * len(before)
    assert all(r == before[i] for i, r in rows.items() if i != 900_001 and before[i].lang is not None)


def test_whole_pipeline_on_planted_cases(spark, tmp_path):
    # Made-up texts, address included.
    rng = random.Random(5)
    common = "the and of that with this for from have which their would there about other after first water people".split()
    text = lambda n: " ".join(f"{rng.choice(common)} {rng.choice(common)}{rng.choice('abcdefgh')}" for _ in range(n // 2))
    item, base = text(30), text(120)
    rows = [(i, text(80)) for i in range(20)]
    rows += [(100, base), (101, base), (102, base + " end"), (200, f"{text(20)} {item} {text(20)}"), (300, text(40) + " write to jo@example.org")]
    rows += [(400, None), (401, ""), (402, "12 + 3"), (None, text(50)), (500, text(50)), (500, text(50))]
    docs = spark.createDataFrame([(i, t, "en", "web", 0, 0.5, "mine", "x") for i, t in rows],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, lang_pred string, found string")
    benchmark = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    for name, part, table in (("full", docs, benchmark), ("empty", docs.limit(0), benchmark.limit(0))):
        part.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        table.write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, f"{tmp_path}/full").collect()
    assert {r.doc_id for r in packed} == {*range(20), 100, 300, None, 500}
    words = Counter()
    for r in packed:
        words[r.doc_id] += r.n_words
    assert words[100] == 120 and words[500] == 100
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
