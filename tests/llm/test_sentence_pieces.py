"""SentencePiece encoding and decoding against the library, on odd texts and random ids."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from mirrorline.llm import sentence_pieces

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")

TEXTS = [
    "Walking, talking and WALKING again: it's 2024!",
    "",
    None,
    " leading, trailing and  double   blanks ",
    "lines\n\n and \n tabs\t\r\n",
    "▁ as a character ▁▁ of the text",
    "<s> </s> <unk> <0x41> are text",
    "ｆｕｌｌ 東京タワー 🙂🙂 é \x00",
    "ab" * 20_000 + "=-" * 20_000 + " " * 5_000 + "x",
    "same words same words",
    "same words same words",
]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=PATH)


@pytest.fixture(scope="module")
def pieces():
    return sentence_pieces.Pieces(PATH)


def test_columns_equal_the_library(spark, library):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("ids", F.lit("another column"))
    codec = sentence_pieces.PieceCodec(spark, PATH)
    encoded = docs.select("doc_id", codec.encode(F.col("text")).alias("ids"))
    rows = encoded.select("*", codec.decode(F.col("ids")).alias("decoded")).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert row.ids == library.encode(TEXTS[row.doc_id] or "", add_eos=True)
        assert row.decoded == library.decode(row.ids)
    assert docs.limit(0).select(codec.encode(F.col("text"))).count() == 0


def test_random_texts_and_ids(library, pieces):
    draw = random.Random(5)
    parts = ["a", "b", "th", " ", "  ", "\n", "▁", "é", "ｆ", "1", "漢", "<0x0A>", ".", "-", "==", "ing", "😀", " " * 17, "aaa"]
    for _ in range(5_000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 30)))
        assert np.frombuffer(pieces.encode(text), "<i4").tolist() == library.encode(text, add_eos=True), repr(text)
        ids = [draw.choice([draw.randrange(300), draw.randrange(32_000)]) for _ in range(draw.randint(0, 8))]
        assert pieces.decode(ids) == library.decode(ids), ids


def test_every_prefix_ends_in_the_piece_of_the_table(pieces):
    word = "▁▁unbelievable,--=="
    for at, last in enumerate(pieces.prefix_table(word)[:-1]):
        assert pieces.names[last] == pieces.merged(word[: at + 1])[-1]


def test_digests_of_every_document(spark, odd, library):
    job = sentence_pieces.piece_digests(spark, odd, PATH)
    assert job._jdf.queryExecution().executedPlan().toString().count("encoded(text") == 1  # not once for each use
    want = []
    for doc in spark.read.parquet(f"{odd}/documents.parquet").collect():
        ids = library.encode(doc.text or "", add_eos=True)
        digests = (hashlib.sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), library.decode(ids)))
        want.append((doc.doc_id, len(ids), *digests))
    assert sorted(map(tuple, job.collect()), key=str) == sorted(want, key=str)
