"""Fill-in-the-middle training texts: the prefix and suffix of a text come first, its middle last.

Cuts fall on unit boundaries only (lines, words or sentences). Each character belongs to one of four classes,
and the classes of a batch's texts, laid end to end, form a wavelet matrix: one bit row for each bit of the
class, with running counts. Ranks of the classes that end a unit add up to the number of boundaries before any
place, so the units of a text are a difference of two ranks, and a cut is found by bisection on the ranks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.llm.texts import documents, strings

OTHER, LINE_END, BLANK, SENTENCE_END = range(4)
# What ends a unit; the character belongs to the unit that it ends.
UNITS = {"line": (LINE_END,), "word": (LINE_END, BLANK), "sentence": (LINE_END, SENTENCE_END)}
CLASS_OF = np.zeros(256, np.uint8)
CLASS_OF[[0x0A]] = LINE_END
CLASS_OF[[0x09, 0x0B, 0x0C, 0x0D, 0x20]] = BLANK
CLASS_OF[[0x21, 0x2E, 0x3F]] = SENTENCE_END  # ! . ?
MARKS = PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
RESULT = "struct<n:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,output:string>"


class WaveletMatrix:
    """Ranks of small numbers in a sequence: how often each occurs before a place."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = values >> bit & 1
            before = np.concatenate([[0], ones.cumsum(dtype=np.int64)])
            zeros = len(values) - int(before[-1])
            self.levels.append((bit, before, zeros))
            values = np.concatenate([values[ones == 0], values[ones == 1]])  # stable: zeros first

    def rank(self, value: int, places: np.ndarray) -> np.ndarray:
        """How often ``value`` occurs before each of ``places``."""
        start, ends = 0, places
        for bit, before, zeros in self.levels:
            if value >> bit & 1:
                start, ends = zeros + before[start], zeros + before[ends]
            else:
                start, ends = start - before[start], ends - before[ends]
        return ends - start


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class Boundaries:
    """Unit boundaries of several texts laid end to end."""

    def __init__(self, texts: Sequence[str], unit: str):
        points = code_points("".join(texts))
        self.matrix = WaveletMatrix(np.where(points < 256, CLASS_OF[np.minimum(points, 255)], OTHER), 2)
        self.classes = UNITS[unit]
        lengths = np.array([len(t) for t in texts], np.int64)
        self.ends = lengths.cumsum()
        self.starts = self.ends - lengths
        ended = self.before(self.ends) - self.before(np.maximum(self.ends - 1, self.starts))
        self.passed = self.before(self.starts)
        self.units = self.before(self.ends) - self.passed + ((lengths > 0) & (ended == 0))  # the last may lack an end

    def before(self, places: np.ndarray) -> np.ndarray:
        return sum(self.matrix.rank(c, places) for c in self.classes)

    def cuts(self, units: np.ndarray) -> np.ndarray:
        """Where in its text the first ``units`` units of each text end: the least place with so many boundaries before it."""
        low, high, wanted = self.starts.copy(), self.ends.copy(), self.passed + units
        while (low < high).any():
            middle = (low + high) // 2
            enough = self.before(middle) >= wanted
            low, high = np.where(enough | (low == high), low, middle + 1), np.where(enough, middle, high)
        return low - self.starts


@dataclass(frozen=True)
class Rates:
    """Percentages: of texts that are rearranged, and of those, of texts that start with the suffix."""

    rearranged: int = 100
    suffix_first: int = 50


def draws(seed: int, doc_id: object) -> list[int]:
    """Four numbers that depend on the seed and the document's id only."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def arranged(text: str, first: int, second: int, form: str) -> str:
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if form == "psm":
        return f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}" if form == "spm" else text


def restored(output: str, form: str) -> str:
    """The text that ``output`` was made of. Texts that hold a mark are never rearranged, so marks are unambiguous."""
    if form == "plain":
        return output
    rest, middle = output.split(MIDDLE)
    one, two = rest[len(PREFIX) :].split(SUFFIX if form == "psm" else PREFIX)
    return one + middle + two if form == "psm" else two + middle + one


def fill_in_middle(doc_id: Column, text: Column, unit: str = "line", seed: int = 7, rates: Rates = Rates()) -> Column:
    """The rearranged text of each document as a struct: ``n`` units, ``form``, lengths of the parts, and ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``: the text as it is, which
    happens to empty texts, texts that hold one of the marks, and those that ``rates`` leaves alone. Null counts as
    empty. The parts' lengths, in code points, are null for plain texts.
    """

    def transform(ids: pa.Array, texts: pa.Array) -> pa.Array:
        rows, values = [], strings(texts)
        bounds = Boundaries(values, unit)
        drawn = np.array([draws(seed, i) for i in ids.to_pylist()], np.int64).reshape(-1, 4)
        picks = np.sort(drawn[:, :2] % (bounds.units + 1)[:, None], axis=1)
        first, second = bounds.cuts(picks[:, 0]).tolist(), bounds.cuts(picks[:, 1]).tolist()
        for t, n, a, b, (_, _, third, fourth) in zip(values, bounds.units.tolist(), first, second, drawn.tolist()):
            if not t or third % 100 >= rates.rearranged or any(mark in t for mark in MARKS):
                rows.append((n, "plain", None, None, t))
            else:
                form = "spm" if fourth % 100 < rates.suffix_first else "psm"
                rows.append((n, form, a, b - a, arranged(t, a, b, form)))
        columns = list(zip(*rows)) or [[]] * 5
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
        return pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["n", "form", "prefix_chars", "middle_chars", "output"]
        )

    # Not deterministic for Spark's planner, or it would run again for each field of the struct.
    return F.arrow_udf(transform, RESULT).asNondeterministic()(doc_id, text)


def restore(output: Column, form: Column) -> Column:
    """The original text of each output of :func:`fill_in_middle`."""

    @F.arrow_udf("string")
    def original(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.array(map(restored, outputs.to_pylist(), forms.to_pylist()), pa.string())

    return original(output, form)


def rearranged_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut at line ends and rearranged: form, lengths, and digests of the output and the restored text."""
    rows = documents(spark, folder).select("doc_id", fill_in_middle(F.col("doc_id"), F.col("text")).alias("r")).select("doc_id", "r.*")
    return rows.select(
        *rows.columns[:-1],
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
