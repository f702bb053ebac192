"""Personal data in texts: patterns propose spans, checksums confirm them, context words score them.

All of it is built-in column functions, so a scan of the texts is the whole
job: no shuffle and no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.sources.tables import table_path

_NAME = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]"
# A match can only begin where a run of its first characters begins, or right after the match before it
# (\G); that and possessive runs keep long runs of letters or digits linear.
_EMAIL = rf"(?:\G|(?<!{_NAME})){_NAME}++@{_LABEL}++(?:\.{_LABEL}++)++"
_IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+(?![A-Za-z0-9])"

#: Characters of text before a span in which its context words count.
CONTEXT_CHARS = 48


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """13 to 19 digits whose Luhn sum is a multiple of ten."""
    digits = F.reverse(_digits(match))
    doubled = F.transform(
        F.sequence(F.lit(1), F.least(F.length(digits), F.lit(19))),
        lambda i: F.substring(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1),
    )
    total = F.aggregate(doubled, F.lit(0), lambda a, x: a + F.when(x > 9, x - 9).otherwise(x))
    return F.length(digits).between(13, 19) & (total % 10 == 0)


def _mod97(match: Column) -> Column:
    """Country code and check digits moved to the end, letters as 10 to 35: one more than a multiple of 97."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, F.lit(1), F.lit(4)))
    values = F.transform(
        F.sequence(F.lit(1), F.length(turned)),
        lambda i: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), F.substring(turned, i, F.lit(1))) - 1,
    )
    rest = F.aggregate(values, F.lit(0), lambda a, x: (a * F.when(x > 9, 100).otherwise(10) + x) % 97)
    return F.length(plain).between(15, 34) & (rest == 1)


def _ip_parts(match: Column) -> Column:
    parts = F.transform(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
    return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.substring(p, 1, 3).cast("int") <= 255))


class Kind:
    """One kind of personal data: what proposes, what confirms, and which words nearby support it."""

    def __init__(self, name: str, pattern: str, hint: str, valid: Callable[[Column], Column], score: float, words: str):
        self.name, self.pattern, self.hint, self.valid, self.score, self.words = name, pattern, hint, valid, score, words


#: Base kinds in their reporting order, then the kind that a checksum makes safe to add.
KINDS = [
    Kind("email", _EMAIL, "@", lambda m: F.lit(True), 0.9, "mail|contact|write|escri|schreib|courriel"),
    Kind("ip", _IP, r"[0-9]\.[0-9]", _ip_parts, 0.5, "ip|address|server|host|adresse"),
    Kind("card", _CARD, r"[0-9](?:[\x20-]?[0-9]){12}", _luhn, 0.7, "card|visa|credit|pay|karte|carte|tarjeta"),
    Kind("phone", _PHONE, r"\+[0-9]", lambda m: F.length(_digits(m)).between(9, 15), 0.6,
         "phone|call|tel|mobile|fax|anruf"),
    Kind("iban", _IBAN, r"[A-Z]{2}[0-9]{2}", _mod97, 0.9, "iban|bank|account|konto|compte|cuenta"),
]


def _running_totals(values: Column, chunk: int = 512) -> Column:
    """Inclusive running sums of an int array; chunks keep the array copies small when there are many values."""

    def sums(a: Column) -> Column:
        return F.aggregate(
            a, F.array().cast("array<int>"), lambda t, x: F.concat(t, F.array(x + F.coalesce(F.get(t, F.size(t) - 1), F.lit(0))))
        )

    starts = F.when(F.size(values) > 0, F.sequence(F.lit(1), F.size(values), F.lit(chunk))).otherwise(
        F.array().cast("array<int>")
    )
    inner = F.transform(starts, lambda s: sums(F.slice(values, s, chunk)))
    before = sums(F.transform(inner, lambda a: F.element_at(a, -1)))
    return F.flatten(
        F.transform(inner, lambda a, i: F.transform(a, lambda x: x + F.coalesce(F.get(before, i - 1), F.lit(0))))
    )


def _pieces(text: Column, kind: Kind) -> Column:
    """For each match in order: the text since the match before it (gap), and the match."""
    pattern = F.lit(rf"(?s)\G(.*?)({kind.pattern})")
    found = F.arrays_zip(
        F.regexp_extract_all(text, pattern, F.lit(1)).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(2)).alias("match"),
    )
    return F.when(text.rlike(kind.hint), found).otherwise(
        F.array().cast("array<struct<gap:string,match:string>>")
    )


def _spans(pieces: Column, kind: Kind) -> Column:
    """Confirmed spans (kind, start, end, score) in code points; ``end`` is exclusive."""
    ends = _running_totals(F.transform(pieces, lambda p: F.length(p["gap"]) + F.length(p["match"])))
    nearby = lambda p: F.lower(F.substring(p["gap"], -CONTEXT_CHARS, CONTEXT_CHARS)).rlike(kind.words)
    placed = F.zip_with(
        pieces, ends,
        lambda p, end: F.struct(
            F.lit(kind.name).alias("kind"),
            (end - F.length(p["match"])).alias("start"),
            end.alias("end"),
            F.when(nearby(p), F.lit((1 + kind.score) / 2)).otherwise(F.lit(kind.score)).alias("score"),
            kind.valid(p["match"]).alias("valid"),
        ),
    )
    return F.filter(placed, lambda s: s["valid"])


def find_personal_data(texts: DataFrame, text: str = "text") -> DataFrame:
    """Add ``found``: an array of (kind, start, end, score) by kind, then start.

    Spans of one kind never overlap and are taken leftmost first; a match that
    fails its check is dropped without a second try.  A null text is an empty
    one; repeated rows are searched one by one.  Other columns stay.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    kept = texts.select("*", *[_pieces(whole, k).alias(f"__{k.name}") for k in KINDS])
    spans = F.concat(*[_spans(F.col(f"__{k.name}"), k) for k in KINDS])
    found = F.transform(spans, lambda s: F.struct(s["kind"], s["start"], s["end"], s["score"]))
    return kept.withColumn("found", found).drop(*[f"__{k.name}" for k in KINDS])


def _redacted(kind: Kind) -> Callable[[Column], Column]:
    mark = F.lit(f"<{kind.name.upper()}>")
    return lambda p: F.concat(p["gap"], F.when(kind.valid(p["match"]), mark).otherwise(p["match"]))


def redact(texts: DataFrame, text: str = "text") -> DataFrame:
    """Replace every confirmed span in ``text`` by its kind in angle brackets, such as ``<EMAIL>``.

    Kinds are taken one after another, the most certain first, so a span of a
    later kind that overlaps an earlier one is looked for in what is left.
    """
    columns = texts.columns
    for kind in sorted(KINDS, key=lambda k: -k.score):
        pieces = F.col("__pieces")
        used = F.aggregate(pieces, F.lit(0), lambda n, p: n + F.length(p["gap"]) + F.length(p["match"]))
        written = F.concat(
            F.array_join(F.transform(pieces, _redacted(kind)), ""), F.substring(F.col(text), used + 1, F.length(text))
        )
        texts = texts.withColumn("__pieces", _pieces(F.col(text), kind)).withColumn(
            text, F.when(F.size("__pieces") > 0, written).otherwise(F.col(text))
        )
    return texts.select(*columns)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in all documents, with counts by kind."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    found = find_personal_data(docs)
    told = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id",
        *[count(k.name).alias(f"n_{k.name}") for k in KINDS[:4]],
        F.sha2(told(F.filter("found", lambda s: s["kind"] != "iban")), 256).alias("base_sha256"),
        told(F.col("found")).alias("spans"),
        F.transform("found", lambda s: s["score"]).alias("scores"),
    )
