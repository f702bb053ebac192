"""Training sequences from raw documents, stage by stage.

Language identification drops what has no recognisable language, near copies
shrink to one document each, documents that repeat benchmark items go, personal
data is masked, and what is left is packed into sequences.  Each stage is
written to the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.contamination import contaminated
from mercato.llm.graph import saved
from mercato.llm.language import fit, identify, vocabulary
from mercato.llm.minhash import near_duplicates
from mercato.llm.packing import pack_documents
from mercato.llm.pii import redact
from mercato.operators.joins import broadcast_checked
from mercato.session import new_run_dir
from mercato.sources.tables import table_path


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id is not in ``ids``; a document without an id stays."""
    return docs.join(ids.select(F.col("doc_id").alias("_gone")).distinct(), F.col("doc_id") == F.col("_gone"), "left_anti")


def _one_text_per_key(docs: DataFrame) -> DataFrame:
    """Rows equal in id and text once, with a ``_key`` for each text.

    That is the id; of several texts of one id, all but the first get a large number of their own.
    """
    repeated = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    keyed = docs.withColumn("_key", F.col("doc_id"))
    if repeated.isEmpty():
        return keyed
    several = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    first = several.groupBy("doc_id").agg(F.min("text").alias("_first"))
    own = F.xxhash64("doc_id", "text").bitwiseAND(F.lit(2**62 - 1)) + F.lit(2**62)
    key = F.when(F.col("text").eqNullSafe(F.col("_first")), F.col("doc_id")).otherwise(own)
    return _without(keyed, repeated).unionByName(several.join(first, "doc_id").withColumn("_key", key).select(keyed.columns))


def _without_keys(keyed: DataFrame, keys: DataFrame) -> DataFrame:
    """``keyed`` less the given keys; these are counted first, so that up to a bound no text has to move."""
    gone = broadcast_checked(saved(keys.select(F.col("doc_id").alias("_gone")).distinct()))
    return keyed.join(gone, F.col("_key") == F.col("_gone"), "left_anti").drop("_key")


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text or letters; write the recognised language into ``lang`` where it was missing."""
    # Each row travels as one value, so none of its columns can clash with what identification adds.
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    known = identify(rows, fit(docs, vocabulary())).where("lang_pred <> 'und'")
    return known.select(
        *[F.coalesce(known["row.lang"], known["lang_pred"]).alias(c) if c == "lang" else known[f"row.{c}"].alias(c) for c in docs.columns]
    )


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id in each group of near copies; different texts of one id are documents each."""
    keyed = _one_text_per_key(docs)
    return _without_keys(keyed, near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text")).where("NOT kept"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    keyed = _one_text_per_key(docs)
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return _without_keys(keyed, contaminated(keyed.select(F.col("_key").alias("doc_id"), "text"), benchmark))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_language),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark", drop_benchmark_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; the sequences of the last one."""
    out = new_run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
