"""Byte-pair encoding against plain merging, on random words and on odd rows."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mercato.llm.byte_pairs import VOCABULARY_FILE, Vocabulary, WordEncoder, decode_tokens, document_tokens, encode_texts, vocabulary_text


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def _merge(word, vocabulary):
    """Carry out the lowest merge until none is left."""
    ids = {s: i for i, s in enumerate(vocabulary.strings)}
    tokens = [ids[c] for c in word[:-1]] + [ids[word[-1] + "</w>"]]
    joined = {pair: token for token, pair in vocabulary.parts.items()}
    while True:
        ranks = [(vocabulary.merges[p], i) for i, p in enumerate(zip(tokens, tokens[1:])) if p in vocabulary.merges]
        if not ranks:
            return tokens
        at = min(ranks)[1]
        tokens[at : at + 2] = [joined[tokens[at], tokens[at + 1]]]


def test_small_random_vocabularies_give_the_merged_tokens():
    rng = random.Random(3)
    for _ in range(60):
        strings = ["a", "b", "a</w>", "b</w>"]
        merges, parts = {}, {}
        while len(strings) < 14:
            left, right = rng.randrange(len(strings)), rng.randrange(len(strings))
            string = strings[left] + strings[right]
            if strings[left].endswith("</w>") or string in strings:
                continue
            merges[left, right], parts[len(strings)] = len(merges), (left, right)
            strings.append(string)
        vocabulary = Vocabulary(strings, merges, parts, {})
        encoder = WordEncoder(vocabulary)
        for _ in range(60):
            word = "".join(rng.choice("aab") for _ in range(rng.randint(1, 14)))
            assert encoder.tokens(word) == _merge(word, vocabulary), (strings, word)


def test_same_tokens_and_text_as_the_library(spark, tokenizer):
    rng = random.Random(5)
    texts = ["".join(rng.choice("ab 'sS1é漢ΣİÀ́!\n\t\x85　²") for _ in range(rng.randint(0, 80))) for _ in range(2000)]
    texts += ["a" * 100_000, "x<|endoftext|>Y z<|startoftext|><|endoftext|>", "<|EndOfText|>", " \n", "Straße 12½", "no end\x00 "]
    texts += texts[:3] + [None]
    rows = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "row int, text string, decoded int")
    found = decode_tokens(encode_texts(rows, vocabulary_text()), vocabulary_text()).orderBy("row").collect()
    expected = tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [r.token_ids for r in found] == [e.ids for e in expected]
    assert [r.decoded for r in found] == [tokenizer.decode(e.ids, skip_special_tokens=False) for e in expected]
    assert [r.text for r in found] == texts
    assert encode_texts(rows.limit(0), vocabulary_text()).count() == 0


def test_digests_of_documents(spark, tokenizer, sf0001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    found = document_tokens(spark, sf0001).orderBy(F.rand(1)).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()
