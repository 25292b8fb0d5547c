"""SentencePiece encoding and decoding by a prefix table, for models of the BPE type.

Merging pairs by score ends in one sequence of pieces only, and a sequence is that one exactly if each two
neighbours in it would stay as they are when merged on their own. So every prefix of a text has one last
piece. An automaton over the vocabulary finds the pieces that end at each character; the one that is compatible
with the last piece of what lies before it goes into the table. Read backwards, the table gives all ids, in a
time that grows with the text's length however long a word is.

White space starts a piece and never follows another character in one, so text is cut there, and the ids of
the words met lately are kept.
"""

from __future__ import annotations

import codecs
import functools
import os
import struct
from collections.abc import Iterable
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.llm.texts import documents, strings

SPACE = "▁"  # stands for a blank in pieces
CACHED_WORDS = 400_000
CACHED_LENGTH = 64  # characters of the longest word that is kept
CACHED_PAIRS = 4_000_000
NOTHING = -1  # the last piece of an empty prefix, and of one that ends in a character without a piece

codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))


class Pieces(dict):
    """A model file's pieces; as a dict, it keeps the packed ids of words met lately."""

    def __init__(self, path: str):
        super().__init__()
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        if model.normalize("Ａ  b ") != f"{SPACE}Ａ{SPACE * 2}b{SPACE}":
            raise ValueError(f"{path}: only models that keep text as it is and put a blank before it are supported")
        self.end = model.eos_id()
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.spaced = [False] * len(names)  # starts with a blank
        self.bytes = [b""] * len(names)  # what an id decodes to; nothing for control ids
        self.of_byte = [model.unk_id()] * 256
        self.scores: dict[str, float] = {}
        self.automaton = ahocorasick.Automaton()
        for i, name in enumerate(names):
            if model.is_byte(i):
                value = int(name[1:-1], 16)
                self.bytes[i], self.of_byte[value] = bytes([value]), i
            elif model.is_unknown(i):
                self.bytes[i] = " ⁇ ".encode()
            elif not model.is_control(i):
                if SPACE in name.lstrip(SPACE):
                    raise ValueError(f"{path}: the piece {name!r} has a blank behind other characters")
                self.scores[name] = model.get_score(i)
                self.spaced[i], self.bytes[i] = name.startswith(SPACE), name.replace(SPACE, " ").encode()
                self.automaton.add_word(name, (i, len(name)))
        self.automaton.make_automaton()
        self.names, self.lengths = names, list(map(len, names))
        self.packed = [struct.pack("<i", i) for i in range(len(names))]
        self.control = {i for i in range(len(names)) if model.is_control(i)}
        self.after: list[dict[int, bool]] = [{} for _ in range(len(names) + 1)]  # the last one is for NOTHING
        self.known_pairs = 0
        # A character without a piece is never merged, so lines are words of their own if a line's end has none.
        self.line_end = "\n" if "\n" not in self.scores else ""
        self.pattern = regex.compile(f"{SPACE}+[^{SPACE}{self.line_end}]*|[^{SPACE}{self.line_end}]+|\n")

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by the definition: join the neighbours of best score, leftmost first."""
        parts, find, none = list(text), self.scores.get, -np.inf
        joins = [find(a + b, none) for a, b in zip(parts, parts[1:])]
        while joins and (best := max(joins)) > none:
            at = joins.index(best)
            parts[at] += parts.pop(at + 1)
            del joins[at]
            if at:
                joins[at - 1] = find(parts[at - 1] + parts[at], none)
            if at < len(joins):
                joins[at] = find(parts[at] + parts[at + 1], none)
        return parts

    def compatible(self, left: int, right: int) -> bool:
        """Whether ``right`` can follow ``left``: merging the characters of both gives just these two pieces."""
        if self.known_pairs >= CACHED_PAIRS:
            self.after, self.known_pairs = [{} for _ in self.after], 0
        pieces = [self.names[i] for i in (left, right) if i != NOTHING]
        self.after[left][right] = found = self.merged("".join(pieces)) == pieces
        self.known_pairs += 1
        return found

    def prefix_table(self, word: str) -> list[int]:
        """For every character of a word, the last piece of the text up to it; then NOTHING, for no text at all."""
        last, after = [NOTHING] * (len(word) + 1), self.after
        for at, (piece, length) in self.automaton.iter(word):
            if last[at] == NOTHING:
                left = last[at - length]  # place -1 is the entry for no text
                valid = after[left].get(piece)
                if self.compatible(left, piece) if valid is None else valid:
                    last[at] = piece
        return last

    def word_ids(self, word: str) -> bytes:
        """Ids of one word, read backwards from the table."""
        last, lengths, packed = self.prefix_table(word), self.lengths, self.packed
        at, found = len(word) - 1, []
        while at >= 0:
            piece = last[at]
            if piece == NOTHING:
                found += [packed[self.of_byte[b]] for b in reversed(word[at].encode())]
                at -= 1
            else:
                found.append(packed[piece])
                at -= lengths[piece]
        found.reverse()
        return b"".join(found)

    def split(self, text: str) -> list[str]:
        """Words with the blanks before them; no piece reaches from one into another."""
        if SPACE in text or "  " in text or text.startswith(" ") or not self.line_end:
            return self.pattern.findall(SPACE + text.replace(" ", SPACE))
        return f"{SPACE}{text}".replace(" ", f" {SPACE}").replace("\n", " \n ").split(" ")

    def __missing__(self, word: str) -> bytes:
        ids = self.word_ids(word)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:  # what came first is mostly what is frequent
                for rare in list(self)[CACHED_WORDS // 4 :]:
                    del self[rare]
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text and the end id, as little-endian 32-bit integers."""
        return b"".join(map(self.__getitem__, self.split(text) if text else ())) + self.packed[self.end]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of any ids; bytes that form no character become U+FFFD each."""
        runs = [list(run) for control, run in groupby(ids, self.control.__contains__) if not control]
        text = "".join([b"".join(map(self.bytes.__getitem__, run)).decode(errors="each-byte") for run in runs])
        return text[1:] if runs and self.spaced[runs[0][0]] else text


@functools.cache
def shipped_pieces(model: str) -> Pieces:
    return Pieces(SparkFiles.get(model))


class PieceCodec:
    """Encoding and decoding as column functions, for one model file, which is sent to all workers."""

    def __init__(self, spark: SparkSession, model: str):
        spark.sparkContext.addFile(model)
        self.model = os.path.basename(model)

    def encode(self, text: Column) -> Column:
        """Ids of each text with the end id, as ARRAY<INT>; null is encoded like an empty text.

        Spark is told that the function is not deterministic, or it would run it again for each use of the ids.
        """
        model = self.model

        def encoded(texts: pa.Array) -> pa.Array:
            pieces = shipped_pieces(model)
            rows = [pieces.encode(t) for t in strings(texts)]
            ends = np.cumsum([0, *(len(r) // 4 for r in rows)], dtype=np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(rows), "<i4")))

        return F.arrow_udf(encoded, "array<int>").asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """The text of each row of ids; null ids give null."""
        model = self.model

        @F.arrow_udf("string")
        def decoded(rows: pa.Array) -> pa.Array:
            pieces = shipped_pieces(model)
            return pa.array([pieces.decode(row.values.to_pylist()) if row.is_valid else None for row in rows], pa.string())

        return decoded(ids)


def piece_digests(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Encode and decode every document; per document, the number of ids and digests of ids and decoded text.

    ``model`` is the path of the model file; by default, piece_bpe_32k.model in $TOKENIZER_DIR.
    """
    codec = PieceCodec(spark, model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = documents(spark, folder).select("doc_id", codec.encode(F.col("text")).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )
