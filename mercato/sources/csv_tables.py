"""Tables as headered CSV text, without loss.

Writer and reader agree on quoting, so any text comes back as it was: commas,
quotes, backslashes, line breaks and blanks at the ends included.  A null is an
empty field, an empty text a pair of quotes.  Line breaks inside a field keep a
file from being split, so large tables belong in many files; the writer starts
a new one after ``ROWS_PER_FILE`` rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.operators.profile import narrow_integer_types
from mercato.sources.schemas import LISTINGS
from mercato.sources.sinks import write_parquet, write_snapshot

ROWS_PER_FILE = 1_000_000
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_FORMAT = {
    "header": True, "quote": '"', "escape": '"', "lineSep": "\n", "timestampNTZFormat": TIME_FORMAT,
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as headered CSV files; times are cut to the whole second."""
    df.write.mode("errorifexists").options(**_FORMAT, maxRecordsPerFile=ROWS_PER_FILE, emptyValue='""').csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headered CSV with declared types; a field that does not fit its type fails the job."""
    # The reader would take an empty text for a null too, so nulls go by a mark that no text holds.
    options = dict(_FORMAT, multiLine=True, mode="FAILFAST", emptyValue="", nullValue=uuid.uuid4().hex)
    return spark.read.schema(schema).options(**options).csv(path)


def import_listings(spark: SparkSession, csv_path: str, out_dir: str, stamp: dt.datetime) -> DataFrame:
    """Import a listing export and store it as the snapshot of ``stamp``."""
    return write_snapshot(read_csv_table(spark, csv_path, LISTINGS), out_dir, stamp)


#: Types a column of unknown type can have, first match first; text is what remains.
KNOWN_TYPES = ("bigint", "double", "timestamp_ntz")
#: Share of a column's values that must read as a type for the others to count as damaged.
MOSTLY = 0.8
#: Stands for no separator and no quote, so that a line comes as it is.
_WHOLE_LINES = {"header": True, "sep": "\u0001", "quote": "", "emptyValue": "", "lineSep": "\n", "ignoreLeadingWhiteSpace": False,
                "ignoreTrailingWhiteSpace": False}


def write_lines(lines: DataFrame, header: str, path: str) -> None:
    """Write a column of text lines as files that each begin with ``header``."""
    lines.toDF(header).write.mode("errorifexists").options(**_WHOLE_LINES).csv(path)


def import_damaged_csv(spark: SparkSession, csv_path: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Import headered CSV text of unknown types; returns the stored sound rows and the stored damaged lines.

    A line is a record; blank lines are none.  A column is of the first known
    type that nearly all of its values read as, and integers get the narrowest
    type that holds them.  Damaged lines ``(raw_line, reason)`` are those with
    ``too few fields``, with ``too many fields`` or with a ``bad value`` for its
    column.  Empty fields are null, and a column without values is text.
    """
    names = spark.read.text(csv_path).first()[0].split(",")
    lines = spark.read.schema("raw_line string").options(**_WHOLE_LINES).csv(csv_path)
    # Separators count outside quotes only.
    n_fields = F.regexp_count(F.regexp_replace("raw_line", r'"(?:[^"]|"")*"', ""), F.lit(",")) + 1
    length = F.when(n_fields < len(names), "too few fields").when(n_fields > len(names), "too many fields")
    strings = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(names))])
    fields = F.from_csv("raw_line", strings.simpleString().removeprefix("struct<").removesuffix(">").replace(":", " "), {"escape": '"'})
    parsed = lines.select("raw_line", length.alias("length"), fields.alias("fields"))

    found = _column_types(parsed.where("length IS NULL"), len(names))
    typed = [F.col(f"fields._{i}").try_cast(t).alias(n) for i, (n, t) in enumerate(zip(names, found, strict=True))]
    lost: Column = F.lit(False)
    for i, t in enumerate(found):
        lost = lost | (F.col(f"fields._{i}").isNotNull() & F.col(f"fields._{i}").try_cast(t).isNull())
    judged = parsed.withColumn("reason", F.coalesce("length", F.when(lost, "bad value")))
    sound = write_parquet(judged.where("reason IS NULL").select(*typed), f"{out_dir}/typed")
    damaged = write_parquet(judged.where("reason IS NOT NULL").select("raw_line", "reason"), f"{out_dir}/damaged")
    return write_parquet(narrow_integer_types(sound), f"{out_dir}/sound"), damaged


def _column_types(parsed: DataFrame, n: int) -> list[str]:
    """The type of each column of ``fields``, from the share of values that read as it."""
    counts = [F.count(f"fields._{i}").alias(f"all_{i}") for i in range(n)]
    counts += [F.count(F.col(f"fields._{i}").try_cast(t)).alias(f"{t}_{i}") for i in range(n) for t in KNOWN_TYPES]
    seen = parsed.agg(*counts).first()
    fits = lambda i, t: seen[f"all_{i}"] and seen[f"{t}_{i}"] >= MOSTLY * seen[f"all_{i}"]
    return [next((t for t in KNOWN_TYPES if fits(i, t)), "string") for i in range(n)]
