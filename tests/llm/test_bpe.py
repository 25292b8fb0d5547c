"""Encoding against the tokenizers library, on odd texts and with small and empty lexicons."""

from __future__ import annotations

import gc
import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mirrorline.llm import bpe

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")

TEXTS = [
    "Walking, talking and WALKING again: it's 2024!",
    "",
    None,
    "   \n\t ",
    "ΣΑΣ İstanbul été naïve Ɤ\U00010d50x 東京タワー 🙂🙂",
    "before<|endoftext|>after <|startoftext|>",
    "x" * 5000 + " " + "ab" * 3000,
    "we'll they've 'tis can't \x1c \x85   end",
    "same words same words",
    "same words same words",
    "marks in an order of their own: \u09fe\u0327 e\u0301\u0327",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.mark.parametrize("words", [1, 10, 1000])
def test_encoding_and_decoding_equal_the_library(spark, library, words):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    codec = bpe.Codec(docs, PATH, lexicon_words=words)
    ids = docs.select("doc_id", codec.encode(F.col("text")).alias("ids"))
    for row in ids.select("*", codec.decode(F.col("ids")).alias("decoded")).collect():
        want = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == want
        assert row.decoded == library.decode(want, skip_special_tokens=False)


def test_each_text_is_encoded_once(spark, sf0001):
    plan = bpe.encoding_digests(spark, sf0001, PATH)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("encoded(text") == 1


def test_workers_keep_no_encoder(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    assert docs.select(bpe.Codec(docs, PATH).encode(F.col("text")).alias("ids")).where("size(ids) > 0").count() > 0

    def kept(batches):
        gc.collect()
        found = sum(isinstance(o, bpe.Encoder) for o in gc.get_objects())
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"n": [found]})

    assert spark.range(0, 64, 1, 16).mapInArrow(kept, "n long").agg(F.sum("n")).first()[0] == 0


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, ids string")
    codec = bpe.Codec(docs, PATH)
    assert docs.select(codec.encode(F.col("text"))).count() == 0


def test_lexicon_holds_exactly_its_words_and_shares_endings(tmp_path):
    words = {b"walking": (1, 9), b"talking": (2, 9), b"talk": (2,), b"walk": (1, 5), b"a": (7, 7, 7), b"ab": (7, 8)}
    compiled = bpe.compile_lexicon(words.items())
    (tmp_path / "lexicon").write_bytes(compiled)
    lexicon = bpe.Lexicon(str(tmp_path / "lexicon"))
    assert {w: tuple(lexicon.get(w)) for w in words} == words
    assert all(lexicon.get(w) is None for w in (b"", b"w", b"walkin", b"walkings", b"abc", b"z"))
    prefixes = {w[:i] for w in words for i in range(len(w) + 1)}
    assert len(lexicon.endings) < len(prefixes)


def test_digests_of_every_document(spark, sf0001, library):
    got = {r.doc_id: r for r in bpe.encoding_digests(spark, sf0001, PATH).collect()}
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").collect()
    assert len(got) == len(docs)
    for doc in docs:
        ids = library.encode(doc.text or "", add_special_tokens=False).ids
        row = got[doc.doc_id]
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        decoded = library.decode(ids, skip_special_tokens=False)
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
