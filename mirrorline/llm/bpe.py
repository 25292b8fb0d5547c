"""Byte-pair encoding with a lexicon of frequent words, and decoding.

Most running text consists of few distinct words. Their token ids are computed once, compiled into
a minimal acyclic transducer (an automaton that shares prefixes and suffixes and emits ids along
its arcs) and memory-mapped by every worker. Words outside the lexicon are merged exactly, pair by
pair in rank order, so the result never depends on what the lexicon holds.

Supported are tokenizer files of the ``tokenizers`` library with a BPE model, an end-of-word
suffix, NFC and lower-case normalisation, byte-level symbols and no decoder of their own.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import mmap
import os
import struct
import sys
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from tokenizers import Tokenizer

from mirrorline.llm.texts import documents, strings
from mirrorline.session import new_run_dir

LEXICON_WORDS = 16_384
CACHED_CHUNKS = 150_000  # held by one task at most; most text needs fewer
SHORT_WORD = 256
CHUNK = regex.compile(r"\S+")
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


@functools.cache
def unassigned() -> regex.Pattern:
    """Matches code points that this Python's Unicode tables do not know yet."""
    spans: list[list[int]] = []
    for point in range(sys.maxunicode + 1):
        if unicodedata.category(chr(point)) == "Cn":
            if spans and spans[-1][1] == point - 1:
                spans[-1][1] = point
            else:
                spans.append([point, point])
    return regex.compile("[" + "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in spans) + "]")


class BytePairs:
    """A tokenizer file: how it splits text into words, and the merges that turn a word into ids."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["type"] != "BPE" or spec["decoder"] is not None or not model["end_of_word_suffix"]:
            raise ValueError(f"{path}: only BPE files with an end-of-word suffix and no decoder are supported")
        vocabulary, suffix, symbols = model["vocab"], model["end_of_word_suffix"], byte_symbols()
        self.path = path
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = {i: token for token, i in (vocabulary | self.special).items()}
        self.tokens = np.array([tokens.get(i) for i in range(max(tokens) + 1)], object)
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.inner = [vocabulary[s] for s in symbols]
        self.final = [vocabulary[s + suffix] for s in symbols]
        self.byte_of = {s: b for b, s in enumerate(symbols)}
        self.merges = {
            (vocabulary[a], vocabulary[b]): rank << 32 | vocabulary[a + b] for rank, (a, b) in enumerate(model["merges"])
        }

    @functools.cached_property
    def library(self) -> Tokenizer:
        """The library's own tokenizer; it takes much memory, and few texts need it."""
        return Tokenizer.from_file(self.path)

    @staticmethod
    def chunks(text: str) -> list[str]:
        """What stands between white space; words never reach beyond it. ASCII comes in lower case."""
        if text.isascii():
            text = text.lower()
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space to str.split alone
            return CHUNK.findall(text)
        return text.split()

    def words(self, text: str) -> list[str]:
        """The words of ``text``, which holds no special token."""
        if not text.isascii():
            try:
                text.encode("latin-1")
            except UnicodeEncodeError:
                if unassigned().search(text):
                    return self.library_words(text)
            if not unicodedata.is_normalized("NFC", text):  # the two sets of tables may order marks differently
                return self.library_words(text)
            text = text.replace("Σ", "σ")  # no final-sigma rule
        return WORD.findall(text.lower())

    def library_words(self, text: str) -> list[str]:
        """The same by the library itself, whose Unicode tables may be newer than Python's."""
        pieces = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
        return [bytes(self.byte_of[s] for s in piece).decode() for piece, _ in pieces]

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word: join the neighbours of lowest rank, leftmost first, until none can be joined."""
        ids = list(map(self.inner.__getitem__, word))
        ids[-1] = self.final[word[-1]]
        if len(ids) > SHORT_WORD:
            return self.merge_queued(ids)
        find, none = self.merges.get, 1 << 62
        joins = list(map(find, zip(ids, ids[1:]), repeat(none)))  # rank and joined id of each neighbour pair
        while joins and (best := min(joins)) < none:
            i = joins.index(best)
            ids[i] = best & 0xFFFFFFFF
            del ids[i + 1], joins[i]
            if i:
                joins[i - 1] = find((ids[i - 1], ids[i]), none)
            if i < len(joins):
                joins[i] = find((ids[i], ids[i + 1]), none)
        return ids

    def merge_queued(self, ids: list[int]) -> list[int]:
        """The same with a queue of possible joins, so that the time stays near-linear in a word's length."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue: list[tuple[int, int]] = []

        def offer(left: int) -> None:
            if after[left] < len(ids) and (found := self.merges.get((ids[left], ids[after[left]]))):
                heapq.heappush(queue, (found, left))

        for i in range(len(ids) - 1):
            offer(i)
        while queue:
            found, left = heapq.heappop(queue)
            right = after[left]
            if ids[left] < 0 or right >= len(ids) or self.merges.get((ids[left], ids[right])) != found:
                continue  # one of the two has been joined with another neighbour
            ids[left], ids[right] = found & 0xFFFFFFFF, -1
            after[left] = after[right]
            if after[left] < len(ids):
                before[after[left]] = left
            if before[left] >= 0:
                offer(before[left])
            offer(left)
        return [i for i in ids if i >= 0]


@dataclass
class State:
    """A state under construction. Each arc is [target, output]; ``ending`` is what a word that ends here adds."""

    arcs: dict[int, list] = field(default_factory=dict)
    ending: tuple[int, ...] | None = None


def shared(a: tuple[int, ...], b: tuple[int, ...]) -> int:
    """Length of the common prefix."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def compile_lexicon(words: Iterable[tuple[bytes, tuple[int, ...]]]) -> bytes:
    """Compile distinct, non-empty words and their ids into a minimal acyclic transducer.

    Words are added in byte order. A state is final once no later word can pass through it; it is
    then merged with an equal state if there is one. Ids move towards the start as far as all words
    through an arc agree on them, which leaves more endings equal.
    """
    known: dict[tuple, int] = {}
    path, previous = [State()], b""

    def settle(state: State) -> int:
        arcs = tuple((label, target, out) for label, (target, out) in sorted(state.arcs.items()))
        return known.setdefault((arcs, state.ending), len(known))

    def settle_tail(depth: int) -> None:
        while len(path) > depth + 1:
            number = settle(path.pop())
            path[-1].arcs[previous[len(path) - 1]][0] = number

    for word, ids in sorted(words):
        depth = shared(tuple(previous), tuple(word))
        settle_tail(depth)
        for i in range(depth):
            arc, state = path[i].arcs[word[i]], path[i + 1]
            keep = shared(arc[1], ids)
            rest, arc[1], ids = arc[1][keep:], arc[1][:keep], ids[keep:]
            if rest:
                for later in state.arcs.values():
                    later[1] = rest + later[1]
                if state.ending is not None:
                    state.ending = rest + state.ending
        for label in word[depth:]:
            path[-1].arcs[label] = [None, ids]
            path.append(State())
            ids = ()
        path[-1].ending = ()
        previous = word
    settle_tail(0)
    root = settle(path[0])

    outputs: dict[tuple[int, ...], int] = {}
    pool = [0]  # place 0: an arc that emits nothing, or a state where no word ends

    def place(ids: tuple[int, ...]) -> int:
        if ids not in outputs:
            outputs[ids] = len(pool)
            pool.extend((len(ids), *ids))
        return outputs[ids]

    labels, targets, emitted, first, endings = bytearray(), [], [], [0], []
    for arcs, ending in known:
        for label, target, out in arcs:
            labels.append(label)
            targets.append(target)
            emitted.append(place(out) if out else 0)
        first.append(len(labels))
        endings.append(0 if ending is None else place(ending))
    numbers = np.array([*first, *endings, *targets, *emitted, *pool], "<u4").tobytes()
    return struct.pack("<4I", root, len(known), len(targets), len(pool)) + numbers + bytes(labels)


class Lexicon:
    """A compiled lexicon, memory-mapped: workers on one machine share its pages."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        self.root, states, arcs, pool = struct.unpack_from("<4I", self.map)
        at = 16
        parts = []
        for size in (states + 1, states, arcs, arcs, pool):
            parts.append(memoryview(self.map)[at : at + 4 * size].cast("I"))
            at += 4 * size
        self.first, self.endings, self.targets, self.emitted, self.pool = parts
        self.labels = at

        self.arcs: dict[int, dict[int, tuple[int, list[int]]]] = {}

    def output(self, place: int) -> list[int]:
        return self.pool[place + 1 : place + 1 + self.pool[place]].tolist()

    def leaving(self, state: int) -> dict[int, tuple[int, list[int]]]:
        """The arcs of a state by label: target and ids. States that words pass through are kept unpacked."""
        span = range(self.first[state], self.first[state + 1])
        self.arcs[state] = found = {
            self.map[self.labels + arc]: (self.targets[arc], self.output(self.emitted[arc])) for arc in span
        }
        return found

    def get(self, word: bytes) -> list[int] | None:
        """The word's ids, or None if the lexicon does not hold it."""
        state, ids, arcs = self.root, [], self.arcs
        for label in word:
            arc = (arcs.get(state) or self.leaving(state)).get(label)
            if arc is None:
                return None
            state, out = arc
            if out:
                ids += out
        return ids + self.output(self.endings[state]) if self.endings[state] else None


class Encoder(dict):
    """Turns texts into ids; as a dict, it keeps the ids (as bytes) of the chunks met lately, and those of their words."""

    def __init__(self, pairs: BytePairs, lexicon: Lexicon):
        super().__init__()
        self.pairs, self.lexicon = pairs, lexicon
        self.known: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= CACHED_CHUNKS:
            for kept in (self, self.known):  # what came first is mostly what is frequent
                for rare in list(kept)[CACHED_CHUNKS // 4 :]:
                    del kept[rare]
        words = self.pairs.words(chunk)
        self[chunk] = found = b"".join([self.known.get(w) or self.word(w) for w in words])
        return found

    def word(self, word: str) -> bytes:
        key = word.encode()
        ids = self.lexicon.get(key) or self.pairs.merge(key)
        self.known[word] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian 32-bit integers."""
        pairs, out, at = self.pairs, [], 0
        for match in pairs.special_pattern.finditer(text) if any(token in text for token in pairs.special) else ():
            out += map(self.__getitem__, pairs.chunks(text[at : match.start()]))
            out.append(struct.pack("<I", pairs.special[match[0]]))
            at = match.end()
        out += map(self.__getitem__, pairs.chunks(text[at:]))
        return b"".join(out)


@functools.cache
def shipped_pairs(tokenizer: str) -> BytePairs:
    return BytePairs(SparkFiles.get(tokenizer))


def word_counts(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """How often each word occurs in all texts: ``word``, ``n``. ``tokenizer`` is the name of a shipped file."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = shipped_pairs(tokenizer)
        def totals(chunks: Counter[str]) -> pa.RecordBatch:
            counts: Counter[str] = Counter()
            for chunk, n in chunks.items():
                for word in pairs.words(chunk):
                    counts[word] += n
            return pa.RecordBatch.from_pydict({"word": pa.array(counts, pa.string()), "n": pa.array(counts.values(), pa.int64())})

        chunks: Counter[str] = Counter()
        for batch in batches:
            for t in strings(batch.column(0)):
                chunks.update(pairs.chunks(t))
            if len(chunks) >= CACHED_CHUNKS:
                yield totals(chunks)
                chunks.clear()
        yield totals(chunks)

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def write_shared(spark: SparkSession, path: str, content: bytes) -> None:
    """Write one file where every machine of the cluster can read it."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


class Codec:
    """Encoding and decoding as column functions, for one tokenizer file and one corpus.

    The lexicon holds the ``lexicon_words`` most frequent words of ``docs`` (ties: by word), counted
    over all texts. A null text is encoded like an empty one: no ids. Null ids decode to null.
    """

    def __init__(self, docs: DataFrame, tokenizer: str, text: str = "text", lexicon_words: int = LEXICON_WORDS):
        spark = docs.sparkSession
        spark.sparkContext.addFile(tokenizer)
        self.tokenizer = os.path.basename(tokenizer)
        pairs = BytePairs(tokenizer)
        top = word_counts(docs, self.tokenizer, text).orderBy(F.desc("n"), "word").limit(lexicon_words)
        lexicon = compile_lexicon((w, tuple(pairs.merge(w))) for w in (r.word.encode() for r in top.collect()))
        folder = new_run_dir(spark, "lexicon")
        self.lexicon = f"{os.path.basename(folder)}.lexicon"
        write_shared(spark, f"{folder}/{self.lexicon}", lexicon)
        spark.sparkContext.addFile(f"{folder}/{self.lexicon}")

    def encode(self, text: Column) -> Column:
        """Token ids of each text, as ARRAY<INT>.

        Spark is told that the function is not deterministic, or it would run it again for each use of the ids.
        """
        tokenizer, lexicon = self.tokenizer, self.lexicon

        def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            # Made for each task: workers outlive their tasks, and an encoder's chunks take much memory.
            encoder = Encoder(shipped_pairs(tokenizer), Lexicon(SparkFiles.get(lexicon)))
            for texts in batches:
                rows = [encoder.encode(t) for t in strings(texts)]
                ends = np.cumsum([0, *(len(r) // 4 for r in rows)], dtype=np.int32)
                yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(rows), "<i4")))

        return F.arrow_udf(encoded, "array<int>").asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """The text that the tokenizer's library gives for these ids: their tokens, joined by spaces."""
        tokenizer = self.tokenizer

        @F.arrow_udf("string")
        def decoded(rows: pa.Array) -> pa.Array:
            tokens = shipped_pairs(tokenizer).tokens
            ids = (row.values.to_numpy(zero_copy_only=False) if row.is_valid else None for row in rows)
            return pa.array([None if i is None else " ".join(tokens[i].tolist()) for i in ids], pa.string())

        return decoded(ids)


@F.arrow_udf(StringType())
def ids_sha256(rows: pa.Array) -> pa.Array:
    """SHA-256 of each row's ids as little-endian unsigned 32-bit integers, in lowercase hex."""
    packed = (row.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes() if row.is_valid else b"" for row in rows)
    return pa.array([hashlib.sha256(p).hexdigest() for p in packed], pa.string())


def encoding_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document; per document, the number of tokens and digests of ids and decoded text.

    ``tokenizer`` is the path of the tokenizer file; by default, word_bpe_49k.json in $TOKENIZER_DIR.
    """
    docs = documents(spark, folder).select("doc_id", "text")
    codec = Codec(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = docs.select("doc_id", codec.encode(F.col("text")).alias("token_ids"))
    return ids.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        ids_sha256("token_ids").alias("ids_sha256"),
        F.sha2(codec.decode(F.col("token_ids")), 256).alias("decoded_sha256"),
    )
