"""Finding licence notices by the Dice coefficient over word bigrams.

Lines, paragraphs and the whole of a document are normalised and compared with notices, file headers and
full texts of known licences, and so is every run of words as long as a template. Two texts of a and b
bigrams can reach a coefficient of t only if the smaller number is at least t / (2 - t) of the larger, and
only if they share t / (2 - t) of either, so most passages are compared with few templates or none.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.llm.decontamination import words
from mirrorline.llm.texts import documents, strings

SIMILARITY = 0.8
#: Usual notices, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-2.0-only": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0-only": "This work is licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0-only": "This work is licensed under the GNU Affero General Public License, version 3",
    "BSD-3-Clause": "Released under the BSD 3-Clause License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC0-1.0": "Released under CC0 1.0 Universal",
}
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}
General Public License as published by the Free Software Foundation, {1}. This program is distributed in the hope
that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR
A PARTICULAR PURPOSE. See the GNU {0} General Public License for more details. You should have received a copy of the
GNU {0} General Public License along with this program. If not, see <https://www.gnu.org/licenses/>."""
GNU_LICENCES = [("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser", "2.1"), ("LGPL-3.0", "Lesser", "3"), ("AGPL-3.0", "Affero", "3")]
#: What the licences ask to be put at the top of each file.
HEADERS = [
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
        required by applicable law or agreed to in writing, software distributed under the License is distributed on an
        "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    ),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    *((f"{name}-only", GNU_HEADER.format(kind, f"version {number} of the License")) for name, kind, number in GNU_LICENCES),
    *(
        (f"{name}-or-later", GNU_HEADER.format(kind, f"either version {number} of the License, or (at your option) any later version"))
        for name, kind, number in GNU_LICENCES
    ),
]
MATCHES = "array<struct<licence:string,similarity:double,first_line:int,last_line:int>>"


def bigrams(tokens: list[bytes]) -> set[tuple[bytes, bytes]]:
    return set(zip(tokens, tokens[1:]))


def full_texts() -> list[tuple[str, str]]:
    """The licences themselves, from the files in ``licence_texts``, which are named by SPDX identifier."""
    files = (resources.files("mirrorline.llm") / "licence_texts").iterdir()
    return sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files if f.name.endswith(".txt"))


@dataclass(frozen=True)
class Match:
    """A run of words, from ``start`` to before ``end``, that resembles a template, and how many bigrams they share."""

    licence: str
    similarity: float
    shared: int
    start: int
    end: int

    def overlaps(self, other: Match) -> bool:
        return self.start < other.end and other.start < self.end


def passages(lines: list[list[bytes]]) -> Iterator[tuple[int, list[bytes]]]:
    """Place of the first word, and the words, of each line, and of each paragraph of several lines."""
    place, count, gathered = 0, 0, []
    for found in [*lines, []]:
        if found:
            yield place, found
            place, count = place + len(found), count + 1
            gathered += found
            continue
        if count > 1:
            yield place - len(gathered), gathered
        count, gathered = 0, []


class Templates:
    """Templates by their bigrams, so that a passage meets only those that it shares some with."""

    def __init__(self, templates: Iterable[tuple[str, str]], similarity: float):
        self.similarity, self.least = similarity, similarity / (2 - similarity)
        self.names: list[str] = []
        self.lengths: list[int] = []  # in bigrams, repeated ones included
        self.sizes: list[int] = []
        self.holders: dict[tuple[bytes, bytes], list[int]] = defaultdict(list)
        for number, (licence, text) in enumerate(templates):
            tokens = words(text)
            found = bigrams(tokens)
            self.names.append(licence)
            self.lengths.append(len(tokens) - 1)
            self.sizes.append(len(found))
            for pair in found:
                self.holders[pair].append(number)
        self.smallest = self.least * min(self.sizes, default=0)
        self.largest = max(self.sizes, default=0) / self.least

    def shared(self, found: set[tuple[bytes, bytes]]) -> dict[int, int]:
        """How many of the bigrams each template has, if any."""
        return Counter(number for pair in found & self.holders.keys() for number in self.holders[pair])

    def best(self, start: int, tokens: list[bytes]) -> Match | None:
        """The template most like a whole passage, if similar enough, a tie going to the first by name."""
        if len(tokens) - 1 < self.smallest:
            return None
        found = bigrams(tokens)
        if not self.smallest <= len(found) <= self.largest:
            return None
        scores = [
            (-2 * n / (self.sizes[t] + len(found)), self.names[t], n)
            for t, n in self.shared(found).items()
            if self.least <= self.sizes[t] / len(found) <= 1 / self.least
        ]
        if not scores or -min(scores)[0] < self.similarity:
            return None
        score, licence, n = min(scores)
        return Match(licence, -score, n, start, start + len(tokens))

    def windows(self, tokens: list[bytes]) -> Iterator[Match]:
        """Runs of words as long as a template that are similar enough to it, the most similar of those that overlap."""
        near = [t for t, n in self.shared(bigrams(tokens)).items() if n >= self.least * self.sizes[t]]
        if not near:
            return
        pairs = list(zip(tokens, tokens[1:]))
        last: dict[tuple[bytes, bytes], int] = {}
        before = np.empty(len(pairs), np.int64)  # where the same bigram was last
        for i, pair in enumerate(pairs):
            before[i], last[pair] = last.get(pair, -1), i
        held: dict[int, list[int]] = {t: [] for t in near}
        for i, pair in enumerate(pairs):
            for t in self.holders.get(pair, ()):
                if t in held:
                    held[t].append(i)
        for t in near:
            length = min(self.lengths[t], len(pairs))
            shared = distinct(before, np.array(held[t]), length)
            score = 2 * shared / (self.sizes[t] + distinct(before, np.arange(len(pairs)), length))
            while score.max() >= self.similarity:
                at = int(score.argmax())
                yield Match(self.names[t], float(score[at]), int(shared[at]), at, at + length + 1)
                score[max(0, at - length) : at + length + 1] = 0

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """Licence, similarity, first and last line (from 0) of all that resembles a template.

        Of matches that overlap, a run of words within or across passages counts only if it shares more with its
        template than they do, and then they do not count.
        """
        lines = [words(line) for line in text.split("\n")]
        tokens = [w for line in lines for w in line]
        matches = [m for start, found in passages(lines) if (m := self.best(start, found))]
        whole = self.best(0, tokens)
        runs: list[Match] = []
        for run in sorted([*self.windows(tokens), *([whole] if whole else [])], key=lambda m: (-m.shared, -m.similarity, m.licence)):
            if not any(run.overlaps(m) for m in runs) and not any(run.overlaps(m) and m.shared >= run.shared for m in matches):
                runs.append(run)
        matches = [m for m in matches if not any(m.overlaps(run) for run in runs)] + runs
        ends = np.cumsum([len(line) for line in lines])
        placed = [(m, *np.searchsorted(ends, [m.start, m.end - 1], side="right").tolist()) for m in matches]
        return [(m.licence, m.similarity, first, last) for m, first, last in sorted(placed, key=lambda p: (p[2], p[1]))]


def distinct(before: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """For each run of ``length`` bigrams, how many different ones it has, counting only those at ``places``."""
    count = len(before) - length + 1
    first = np.maximum(before[places], places - length) + 1  # first run that has this one and not the one before
    steps = np.bincount(np.minimum(first, count), minlength=count + 1) - np.bincount(np.minimum(places + 1, count), minlength=count + 1)
    return steps[:count].cumsum()


def licences(text: Column, templates: Iterable[tuple[str, str]] | None = None, similarity: float = SIMILARITY) -> Column:
    """All licence notices and texts in each whole text; none for null. Without ``templates``, all known ones are used."""
    known = Templates([*TEMPLATES.items(), *HEADERS, *full_texts()] if templates is None else templates, similarity)

    @F.arrow_udf(MATCHES)
    def scanned(texts: pa.Array) -> pa.Array:
        names = ("licence", "similarity", "first_line", "last_line")
        kind = pa.list_(pa.struct(list(zip(names, (pa.string(), pa.float64(), pa.int32(), pa.int32())))))
        return pa.array([[dict(zip(names, m)) for m in known.scan(t)] for t in strings(texts)], kind)

    return scanned(text)


def scan_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the licence of its most similar notice (null without one) and all notices found."""
    found = documents(spark, folder).select("doc_id", licences(F.col("text")).alias("notices"))
    best = F.array_max(F.transform("notices", lambda n: F.struct(n["similarity"], n["licence"])))
    return found.select("doc_id", best["licence"].alias("licence"), best["similarity"].alias("similarity"), "notices")
