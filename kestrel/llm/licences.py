"""Find licence notices in documents: Dice coefficient over word bigrams against known notices.

Short notices, the standard headers of source files and whole licence texts are looked for anywhere in
a text. Of all passages the one most like a notice counts, wherever it begins and ends, so a notice is
found inside a longer line, across lines, and with words added or left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from importlib import resources
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.corpus import in_slices, whole_text
from kestrel.session import ensure_importable


def _gnu(name: str, version: str) -> tuple[str, ...]:
    """The short notice of a GNU licence, the grant of its standard header and the whole header."""
    grant = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        f"GNU {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
    )
    rest = (
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
        f"MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. "
        f"You should have received a copy of the GNU {name} along with this program. If not, see <https://www.gnu.org/licenses/>."
    )
    return f"This work is licensed under the GNU {name}, version {version}.", grant, f"{grant} {rest}"


#: Usual notices and headers of public licences, by SPDX identifier. A word in braces must occur in the passage.
NOTICES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. '
        "See the License for the specific language governing permissions and limitations under the License.",
    ),
    "MIT": ("Released under the MIT License.", "This project is licensed under the terms of the {MIT} license."),
    "BSD-3-Clause": (
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a {BSD}-style license that can be found in the LICENSE file.",
    ),
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3"),
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    "CC0-1.0": ("Released into the public domain under CC0 1.0.",),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
}
_WORD = re.compile(r"[^\W_]+")


def licence_texts() -> dict[str, str]:
    """The whole texts of public licences, by SPDX identifier."""
    folder = resources.files("kestrel.llm") / "licence_texts"
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}


def known_notices() -> dict[str, tuple[str, ...]]:
    """The usual notices of each licence and its whole text."""
    texts = licence_texts()
    return {name: (*NOTICES.get(name, ()), *([texts[name]] if name in texts else [])) for name in sorted({*NOTICES, *texts})}


class NoticeIndex:
    """The word bigrams of notices, to find the passages of a text that are like one."""

    def __init__(self, notices: Mapping[str, tuple[str, ...]], similarity: float) -> None:
        self._similarity = similarity
        self._numbers: dict[str, int] = {}
        held = [(name, text) for name, texts in notices.items() for text in texts]
        self._names = [name for name, _ in held]
        words = [[self._numbers.setdefault(w.lower(), len(self._numbers)) for w in _WORD.findall(text)] for _, text in held]
        self._needed = [self._numbers[m[1].lower()] if (m := re.search(r"\{(\w+)\}", text)) else None for _, text in held]
        grams = [self._grams(np.array(w, np.int64)) for w in words]
        self._known = np.unique(np.concatenate([np.zeros(0, np.int64), *grams]))
        #: How often each notice has each bigram.
        self._uses = np.zeros((len(self._known), len(held)), np.int32)
        for i, own in enumerate(grams):
            np.add.at(self._uses, (np.searchsorted(self._known, own), i), 1)
        self._has = self._uses > 0
        self._sizes = self._uses.sum(axis=0)
        # 2 common / (a + b) >= s needs s / (2 - s) of the notice's bigrams, and no more than (2 - s) / s times as many in the passage.
        self._least = np.maximum(1, np.ceil(self._sizes * similarity / (2 - similarity) - 1e-9)).astype(np.int64)
        self._most = np.floor(self._sizes * (2 - similarity) / similarity + 1e-9).astype(np.int64)

    def _grams(self, words: np.ndarray) -> np.ndarray:
        """A number for each pair of neighbouring words, -1 if a word is in no notice."""
        first, second = words[:-1], words[1:]
        return np.where((first >= 0) & (second >= 0), (first << 32) | second, -1)

    def find(self, text: str) -> list[tuple[str, float, int, int]]:
        """Notices in a text, in order: licence, Dice coefficient, start and end in code points."""
        if not len(self._known):
            return []
        words = np.fromiter(map(self._numbers.get, map(str.lower, _WORD.findall(text)), repeat(-1)), np.int64)
        found, parts = [], [(0, len(words))]
        while parts:
            begin, end = parts.pop()
            chosen = self._apart(words[begin:end])
            found += [(name, score, begin + first, begin + last) for name, score, first, last in chosen]
            # What lies between notices may hold more of them.
            edges = [begin, *(begin + x for _, _, first, last in chosen for x in (first, last + 1)), end]
            parts += [(a, b) for a, b in zip(edges[::2], edges[1::2]) if chosen and b - a > 1]
        if not found:
            return []
        places = [m.span() for m in _WORD.finditer(text)]
        return [(name, score, places[first][0], places[last][1]) for name, score, first, last in sorted(found, key=lambda x: x[2])]

    def _apart(self, words: np.ndarray) -> list[tuple[str, float, int, int]]:
        """The passages most like a notice that do not overlap, by their first and last word.

        Where several do, the one with the most common and the fewest other bigrams stays, so a whole
        licence counts before the notices it quotes.
        """
        ranked = sorted((-gain, -score, self._names[i], first, last) for gain, score, i, first, last in self._alike(words))
        taken, chosen = np.zeros(len(words), bool), []
        for _, score, name, first, last in ranked:
            if not taken[first : last + 1].any():
                taken[first : last + 1] = True
                chosen.append((name, -score, first, last))
        return sorted(chosen, key=lambda x: x[2])

    def _alike(self, words: np.ndarray) -> Iterator[tuple[int, float, int, int, int]]:
        """For each notice and each place where a passage like it begins, the best such passage."""
        grams = self._grams(words)
        row = np.minimum(np.searchsorted(self._known, grams), len(self._known) - 1)
        at = np.flatnonzero(self._known[row] == grams)
        row = row[at]
        has = self._has[row]
        for i in np.flatnonzero(np.count_nonzero(has, axis=0) >= self._least):
            mine = has[:, i]
            places, own, least, most, size = at[mine], row[mine], self._least[i], self._most[i], self._sizes[i]
            starts = np.flatnonzero(places[least - 1 :] - places[: len(places) - least + 1] < most)
            if not len(starts):
                continue
            # A bigram counts as often as the notice has it: not if that many equal ones precede it in the passage.
            order = np.argsort(own, kind="stable")
            back = np.arange(len(own)) - self._uses[own[order], i]
            same = (back >= 0) & (own[order][back] == own[order])
            full = np.full(len(own), -1)
            full[order[same]] = places[order[back[same]]]
            ends = np.searchsorted(places, places + most)
            for start in starts:
                first, reach = places[start], slice(start, ends[start])
                common = np.cumsum(full[reach] < first)
                lengths = places[reach] - first + 1
                scores = 2 * common / (lengths + size)
                best = int(np.argmax(scores))
                last = int(places[start + best]) + 1
                if scores[best] >= self._similarity and (self._needed[i] is None or self._needed[i] in words[first : last + 1]):
                    yield int(3 * common[best] - lengths[best] - size), float(scores[best]), int(i), int(first), last


def find_notices(
    documents: DataFrame, notices: Mapping[str, tuple[str, ...]] | None = None, similarity: float = 0.8
) -> DataFrame:
    """One row per notice found in a document (``doc_id, text``): ``doc_id, licence, score, start, end``.

    ``notices`` are the known ones if not given. ``start`` and ``end`` bound the passage in code points,
    from its first word to its last. Passages do not overlap. Texts without a notice, empty and null
    ones too, give no row; repeated rows give theirs again.
    """
    ensure_importable(documents.sparkSession)
    notices = known_notices() if notices is None else notices
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex(notices, similarity)
        for batch in in_slices(batches, 1):
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                rows += [(doc_id, *x) for x in index.find(text)]
            columns = list(zip(*rows)) or [[]] * 5
            kinds = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "licence", "score", "start", "end"]
            )

    return texts.mapInArrow(run, "doc_id long, licence string, score double, start long, end long")
