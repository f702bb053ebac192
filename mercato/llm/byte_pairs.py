"""Byte-pair encoding with a public vocabulary, by backtracking over longest matches, and decoding.

A row of tokens is the encoding of a word exactly if each two neighbours would
also stay apart on their own.  So no merge is ever carried out: an Aho-Corasick
automaton finds the tokens that begin at each place of a word, the encoder takes
the longest one that is compatible with the token before it, and goes back where
none is.  A place it had to leave is closed for good, hence the time is linear in
the word.  Decoding copies the stretches that an offset table names.

The vocabulary file is the one with word ends: texts are composed (NFC) and
lower-cased, white space is dropped, and a word's last byte carries an end mark.
Which characters are letters follows the installed Unicode tables, so characters
younger than Unicode 15 may be cut otherwise than by other libraries.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.words import blocks, gather
from mercato.sources.tables import table_path

VOCABULARY_FILE = "word_bpe_49k.json"
#: Words whose tokens a task keeps at hand.
KNOWN_WORDS = 1 << 19
#: Ids of the output that are put together at once.
BATCH_BYTES = 1 << 22

#: Words of a text: contractions, letters, single digits, other signs.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: The same for small ASCII letters.
ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\t-\r a-z0-9]+")


@dataclass(eq=False)
class Vocabulary:
    """Token strings, the rank of each merge, the parts of merged tokens and the marks set apart from all text."""

    strings: list[str]
    merges: dict[tuple[int, int], int]
    parts: dict[int, tuple[int, int]]
    special: dict[str, int]


def vocabulary_text(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, which defaults to the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def parse(text: str) -> Vocabulary:
    """Read a vocabulary from the text of its file."""
    content = json.loads(text)
    ids = content["model"]["vocab"]
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    strings = [""] * (1 + max([*ids.values(), *special.values()]))
    for string, i in [*ids.items(), *special.items()]:
        strings[i] = string
    merges, parts = {}, {}
    for rank, (left, right) in enumerate(content["model"]["merges"]):
        pair = ids[left], ids[right]
        merges[pair] = rank
        parts[ids[left + right]] = pair
    return Vocabulary(strings, merges, parts, special)


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself if it is printable, else the next from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


_LETTERS = dict(enumerate(_byte_letters()))
_END = "</w>"


class WordEncoder(dict):
    """Token ids of words as little-endian 32-bit integers; a word that is looked up is encoded once."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.merges = vocabulary.merges
        self.ranks = {token: vocabulary.merges[pair] for token, pair in vocabulary.parts.items()}
        self.parts = vocabulary.parts
        self.compatible: dict[tuple[int, int], bool] = {}
        # Words are searched from behind, so that the matches at a place are the tokens that begin there.  A line feed
        # stands for the end mark, which no other letter of a word can carry.
        self.automaton = ahocorasick.Automaton()
        self.sizes = [len(s.removesuffix(_END)) or len(s) for s in vocabulary.strings]
        self.marked = [s.endswith(_END) and len(s) > len(_END) for s in vocabulary.strings]
        # A token that merging never reaches, because another merge takes its letters first, is left out.
        unused = set(vocabulary.special.values())
        for token, pair in self.parts.items():
            if unused.intersection(pair) or self._crossed(*pair):
                unused.add(token)
        for i, string in enumerate(vocabulary.strings):
            if string and i not in unused:
                plain = string.removesuffix(_END) if self.marked[i] else string
                self.automaton.add_word("\n" * self.marked[i] + plain[::-1], (len(plain), i))
        self.automaton.make_automaton()

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens at one edge of ``token`` while it grows, each with the rank of the merge that ends it."""
        chain, until = [], float("inf")
        while True:
            chain.append((token, until))
            if token not in self.parts:
                return chain
            until, token = self.ranks[token], self.parts[token][side]

    def _crossed(self, left: int, right: int) -> bool:
        """Whether a merge crosses the border of two neighbours while they come about; of equal merges the left one is first."""
        right_edge = self._edge(right, 0)
        for a, a_until in self._edge(left, 1):
            for b, b_until in right_edge:
                rank = self.merges.get((a, b))
                if rank is not None and rank < a_until and rank <= b_until and (a, b) != (left, right):
                    return True
        return False

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two tokens can be neighbours; the answer is noted in the table of compatible pairs."""
        apart = (left, right) not in self.merges and not self._crossed(left, right)
        if len(self.compatible) < 4 * KNOWN_WORDS:
            self.compatible[left, right] = apart
        return apart

    def tokens(self, word: str) -> list[int]:
        """Token ids of one word."""
        letters = word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(_LETTERS)
        size = len(letters)
        begins: list[list[tuple[int, int]]] = [[] for _ in range(size)]
        marked = self.marked
        # Matches that end at one letter come longest first.
        for end, match in self.automaton.iter("\n" + letters[::-1]):
            if (end == match[0]) == marked[match[1]]:
                begins[size - end].append(match)
        path: list[tuple[int, int]] = []  # (token, number of its match)
        closed = bytearray(size + 1)
        compatible = self.compatible
        place, choice, last = 0, 0, -1
        while place < size:
            for length, token in begins[place][choice:]:
                if not closed[place + length]:
                    fits = last < 0 or compatible.get((last, token))
                    if fits is None:
                        fits = self.stay_apart(last, token)
                    if fits:
                        path.append((token, choice))
                        place, choice, last = place + length, 0, token
                        break
                choice += 1
            else:
                closed[place] = 1
                token, choice = path.pop()
                place, choice = place - self.sizes[token], choice + 1
                last = path[-1][0] if path else -1
        return [token for token, _ in path]

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.tokens(word), "<u4").tobytes()
        if len(word) < 64:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = ids
        return ids


class TextEncoder:
    """Texts to token ids."""

    def __init__(self, vocabulary: Vocabulary):
        self.words = WordEncoder(vocabulary)
        self.special = {s: np.array([i], "<u4").tobytes() for s, i in vocabulary.special.items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    def _words(self, text: str) -> list[str]:
        if text.isascii():
            return ASCII_WORDS.findall(text.lower())
        # Each letter is lowered on its own, so a sigma at a word's end gets no form of its own.
        return WORDS.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian 32-bit integers; the vocabulary's own marks in a text are one token each."""
        return b"".join(
            self.special.get(part) or b"".join(map(self.words.__getitem__, self._words(part)))
            for part in self.cut.split(text)
        )


class Decoder:
    """Token ids to texts: token strings with a blank between them."""

    def __init__(self, vocabulary: Vocabulary):
        parts = [s.encode() + b" " for s in vocabulary.strings]
        self.data = np.frombuffer(b"".join(parts), np.uint8)
        self.offsets = np.concatenate(([0], np.cumsum([len(p) for p in parts])))

    def decode(self, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes and offsets of the texts whose tokens are ``ids[first[i]:first[i + 1]]``."""
        picked, offsets = gather(self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids])
        text = self.data[picked]
        ends = offsets[first]
        # The blank after the last token of each text goes.
        keep = np.ones(len(text), bool)
        full = np.flatnonzero(np.diff(first))
        keep[ends[full + 1] - 1] = False
        return text[keep], ends - np.concatenate(([0], np.cumsum(np.diff(first) > 0)))


@lru_cache(1)
def _tools(vocabulary: str) -> tuple[TextEncoder, Decoder]:
    """Encoder and decoder of a Python worker, which keeps them and the words it knows from task to task."""
    parsed = parse(vocabulary)
    return TextEncoder(parsed), Decoder(parsed)


def _with_column(batch: pa.RecordBatch, rows: slice, name: str, values: pa.Array) -> pa.RecordBatch:
    part = batch.slice(rows.start, rows.stop - rows.start)
    columns = dict(zip(part.schema.names, part.columns, strict=True)) | {name: values}
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _encode(vocabulary: str, text: str, ids: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tools(vocabulary)[0]
        for batch in batches:
            for block in blocks(batch.column(text), BATCH_BYTES):
                data, offsets = block.data.tobytes(), block.offsets.tolist()
                found = [encoder.encode(data[a:b].decode(errors="replace")) for a, b in zip(offsets, offsets[1:])]
                ends = np.cumsum([0, *(len(f) // 4 for f in found)]).astype(np.int32)
                values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(found))])
                rows = slice(block.rows.start, block.rows.stop)
                yield _with_column(batch, rows, ids, pa.ListArray.from_arrays(pa.array(ends), values))

    return run


def _decode(vocabulary: str, ids: str, text: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _tools(vocabulary)[1]
        for batch in batches:
            lists = pc.fill_null(batch.column(ids), pa.scalar([], batch.column(ids).type))
            first = np.concatenate(([0], np.cumsum(np.asarray(pc.list_value_length(lists)))))
            flat = np.asarray(lists.flatten())
            low = 0
            while low < len(lists):
                high = max(low + 1, int(np.searchsorted(first, first[low] + BATCH_BYTES // 8, "right")) - 1)
                data, offsets = decoder.decode(flat[first[low] : first[high]], first[low : high + 1] - first[low])
                values = pa.Array.from_buffers(
                    pa.large_string(), high - low, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
                )
                yield _with_column(batch, slice(low, high), text, values.cast(pa.string()))
                low = high

    return run


def encode_texts(texts: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the column ``ids``, the tokens of each whole text; a null or empty text has none.

    All other columns pass through, a column named like the new one is replaced,
    and repeated rows are encoded one by one.
    """
    schema = texts.withColumn(ids, F.lit(None).cast("array<int>")).schema
    return texts.mapInArrow(_encode(vocabulary, text, ids), schema)


def decode_tokens(tokens: DataFrame, vocabulary: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the column ``text``, the token strings of ``ids`` with a blank between them; no tokens give an empty text."""
    schema = tokens.withColumn(text, F.lit(None).cast("string")).schema
    return tokens.mapInArrow(_decode(vocabulary, ids, text), schema)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from hashlib import sha256

    for batch in batches:
        lists = batch.column("token_ids")
        first = np.concatenate(([0], np.cumsum(np.asarray(pc.list_value_length(lists))))) * 4
        data = memoryview(np.ascontiguousarray(np.asarray(lists.flatten()), "<u4")).cast("B")
        digests = [sha256(data[a:b]).hexdigest() for a, b in zip(first.tolist(), first[1:].tolist())]
        yield _with_column(batch, slice(0, batch.num_rows), "token_ids", pa.array(digests, pa.string()))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text decoded from them."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    vocabulary = vocabulary_text()
    found = decode_tokens(encode_texts(docs, vocabulary).drop("text"), vocabulary).select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), "token_ids", F.sha2("decoded", 256).alias("decoded_sha256")
    )
    schema = found.withColumn("token_ids", F.lit("")).schema
    return found.mapInArrow(_digest, schema).withColumnRenamed("token_ids", "ids_sha256").select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )
