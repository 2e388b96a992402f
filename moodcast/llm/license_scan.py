"""Find license notices and texts in documents.

Templates are fingerprinted by winnowing: of every few neighbouring word triples, the one with
the smallest hash goes into an inverted index.  A document's triples are looked up there, which
leaves few candidate places.  A banded alignment of template and document words then gives the
matched share of the template and its span.  Licenses that share most of their words are told apart by
phrases that must match, and by the number of matched words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from importlib import resources
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from moodcast.llm.documents import read_documents
from moodcast.llm.word_hashes import ALPHANUMERIC, text_slices, windows, words_of

_GNU = {
    "GPL-1.0": ("General", "1"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.0": ("Library General", "2"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Licenses that are mostly cited by name, as in "Released under the ... License".
_CITED = {
    "MIT": ("MIT",),
    "MIT-0": ("MIT No Attribution", "MIT-0"),
    "ISC": ("ISC",),
    "0BSD": ("Zero-Clause BSD", "0BSD"),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD"),
    "BSD-4-Clause": ("BSD 4-Clause", "4-Clause BSD", "Original BSD"),
    "Apache-2.0": ("Apache 2.0",),
    "Zlib": ("zlib",),
    "BSL-1.0": ("Boost Software",),
    "Unlicense": ("Unlicense",),
}
_NOTICES = {
    "Apache-2.0": (
        "Licensed under the {Apache} License, {Version 2.0}",
        "Licensed under the {Apache} License, {Version 2.0} (the License); you may not use this file except in compliance with the "
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law "
        "or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR "
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License.",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
    ),
    # The opening is common to all of them; the clauses that follow tell which one it is.
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the {Mozilla} Public License, {v. 2.0}",
        "Licensed under the {Mozilla} Public License, {version 2.0}",
    ),
    "EPL-1.0": ("made available under the terms of the {Eclipse} Public License {v1.0}",),
    "EPL-2.0": (
        "made available under the terms of the {Eclipse} Public License {2.0}",
        "made available under the terms of the {Eclipse} Public License {v. 2.0}",
    ),
    "CC0-1.0": (
        "To the extent possible under law, the author has {waived all copyright} and related or neighboring rights to this work",
        "Licensed under {CC0 1.0}",
    ),
    "public-domain": (
        "This work is in the {public domain}",
        "Released into the {public domain}",
        "Dedicated to the {public domain}",
        "This file has been placed in the {public domain}",
    ),
}
#: Words that a full text must hold, where a relative shares most of the others.
_TELLING = {
    "GPL-3.0": ("The GNU General Public License is a free, copyleft license",),
    "MIT": ("this permission notice shall be included",),
    "BSD-3-Clause": ("used to endorse or promote products",),
    "CC-BY-SA-4.0": ("Attribution-ShareAlike 4.0 International Public License",),
}


def known_templates() -> dict[str, str]:
    """Notices, standard headers and full texts of common licenses, by the identifier of the license.

    A license has several, numbered after "#".  Words in braces tell a license from its relatives.
    """
    found: dict[str, list[str]] = {name: list(texts) for name, texts in _NOTICES.items()}

    def add(name: str, *texts: str) -> None:
        found.setdefault(name, []).extend(texts)

    for name, titles in _CITED.items():
        add(name, *(f"{verb} under the {{{title}}} License" for title in titles for verb in ("Released", "Licensed")))
    for name, (kind, version) in _GNU.items():
        title = f"{{GNU {kind} Public}} License"
        start = "This program is free software: you can redistribute it and/or modify it under the terms of the"
        grant = f"{start} {title} as published by the Free Software Foundation, either {{version {version}}} of the License, or (at your option) any later version."
        short = name.partition("-")[0]
        add(
            name,
            f"This work is licensed under the {title}, {{version {version}}}",
            f"Licensed under the {title}, {{version {version}}}",
            f"Licensed under the {title} {{v{version}}}",
            f"Licensed under the {{{short} v{version}}}",
            f"Licensed under the {{{short}v{version}}}",
            f"{title} {{Version {version}}}",
            f"{start} {title} {{version {version}}} as published by the Free Software Foundation",
            grant,
            f"{grant} This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
            f"warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {title} for more details. You should have received "
            f"a copy of the {title} along with this program. If not, see https://www.gnu.org/licenses/",
        )
    for kind, title in _CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            add(
                f"CC-{kind}-{version}",
                f"Licensed under {{CC {kind} {version}}}",
                f"Licensed under a Creative Commons {{{title} {version}}} License",
                f"Creative Commons {{{title} {version}}} International Public License",
                f"https://creativecommons.org/licenses/{{{kind}/{version}}}",
            )
    for path in resources.files("moodcast.llm").joinpath("licenses").iterdir():
        name = path.name.removesuffix(".txt")
        text = " ".join(re.sub("[{}]", " ", path.read_text("utf-8")).split())
        for words in _TELLING.get(name, ()):
            text = text.replace(words, f"{{{words}}}")
        add(name, text)
        if name == "MIT":
            add("MIT-0", re.sub(", subject to the following conditions:.*?portions of the Software", "", text))
        if name == "BSD-3-Clause":
            clause = "{All advertising materials mentioning features} or use of this software must display the following acknowledgement: This product includes software developed by the University. 4. Neither"
            add("BSD-4-Clause", text.replace("Neither", clause))
    for name in found:
        if name not in ("BSD", "public-domain"):
            add(name, f"SPDX-License-Identifier: {{{name}}}")
    return {f"{name}#{k}": text for name, texts in sorted(found.items()) for k, text in enumerate(texts, 1)}


GRAM, WINNOW, BAND = 3, 2, 4
# Words of a template that are aligned at once, at most.  Longer texts are aligned in parts, so that words
# added or left out in one part do not lead the next one out of the band.
PART = 100


class Template(NamedTuple):
    """Word hashes of a text, and those of the phrases that it must share with a document."""

    name: str
    words: np.ndarray
    telling: list[np.ndarray]


class Index(NamedTuple):
    """Fingerprints of all parts of the templates, sorted, with the part and word position of each."""

    templates: list[Template]
    #: Template, and first and end word, of each part.
    parts: list[tuple[int, int, int]]
    prints: np.ndarray
    part: np.ndarray
    position: np.ndarray


def _hashed(texts: list[str]) -> list[np.ndarray]:
    out = []
    for _, _, data, offsets in text_slices(pa.array(texts, pa.string())):
        found = words_of(data, offsets, ALPHANUMERIC)
        out += [found.hashes[a:b] for a, b in zip(found.offsets[:-1], found.offsets[1:], strict=True)]
    return out


def build_index(templates: Mapping[str, str]) -> Index:
    """Winnow the templates; a run of ``GRAM + WINNOW - 1`` equal words always shares a fingerprint."""
    made = [
        Template(name.partition("#")[0], words, _hashed(re.findall("{(.*?)}", text)))
        for (name, text), words in zip(templates.items(), _hashed(list(templates.values())), strict=True)
    ]
    parts, entries = [], set()
    for k, template in enumerate(made):
        n = len(template.words)
        cuts = np.linspace(0, n, -(-n // PART) + 1).astype(int).tolist()
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            grams = windows(template.words[a:b], GRAM)
            for i in range(max(1, len(grams) - WINNOW + 1)):
                if len(grams):
                    at = i + int(np.argmin(grams[i : i + WINNOW]))
                    entries.add((int(grams[at]), len(parts), at))
            parts.append((k, a, b))
    columns = zip(*sorted(entries), strict=True) if entries else ((), (), ())
    prints, part, position = columns
    return Index(made, parts, np.array(prints, np.uint64), np.array(part, int), np.array(position, int))


def align(template: np.ndarray, words: np.ndarray, diagonal: int, band: int = BAND) -> tuple[int, int, int]:
    """Align a template with the document words around ``diagonal`` (document minus template position).

    A match counts 1; a changed, missing or added word costs 1/2.  Returns the number of
    matched words of the best local alignment, and its first and end word in the document.
    """
    width = 2 * band + 1
    above = [(0.0, 0, 0, 0)] * (width + 1)
    best = (0.0, 0, 0, 0)
    for i, word in enumerate(template.tolist()):
        row: list[tuple[float, int, int, int]] = []
        for b in range(width):
            j = i + diagonal + b - band
            if not 0 <= j < len(words):
                row.append((0.0, 0, 0, 0))
                continue
            score, matched, start, end = above[b]
            if words[j] == word:
                cell = (score + 1, matched + 1, start if matched else j, j + 1)
            else:
                left = row[-1] if row else (0.0, 0, 0, 0)
                score, matched, start, end = max(above[b], above[b + 1], left)
                cell = (score - 0.5, matched, start, end) if score > 0.5 else (0.0, 0, 0, 0)
            row.append(cell)
            best = max(best, cell, key=lambda c: (c[0], c[1]))
        above = [*row, (0.0, 0, 0, 0)]
    return best[1:]


class Match(NamedTuple):
    """Words of a document that match a template or a part of it."""

    matched: int
    start: int
    end: int


def _holds(words: np.ndarray, phrase: np.ndarray) -> bool:
    """Whether the words of ``phrase`` follow each other somewhere in ``words``."""
    n = len(words) - len(phrase) + 1
    return n > 0 and bool(np.logical_and.reduce([words[k : k + n] == w for k, w in enumerate(phrase)]).any())


def _chained(parts: list[tuple[Match, int]]) -> Iterator[Match]:
    """Join the matched parts of one template that follow each other in its order."""
    chain: list[tuple[Match, int]] = []
    for match, number in sorted(parts, key=lambda p: (p[0].start, p[1], p[0].end)):
        if chain and number == chain[-1][1] and match.start < chain[-1][0].end:
            chain[-1] = max(chain[-1], (match, number), key=lambda p: p[0].matched)
            continue
        if chain and number <= chain[-1][1]:
            yield Match(sum(m.matched for m, _ in chain), chain[0][0].start, chain[-1][0].end)
            chain = []
        chain.append((match, number))
    if chain:
        yield Match(sum(m.matched for m, _ in chain), chain[0][0].start, chain[-1][0].end)


def _scanned(index: Index, coverage: float):
    # A changed word spoils GRAM grams.  Half of the others have a fingerprint, and half is left for added words.
    sure = max(0.0, 1 - GRAM * (1 - coverage)) / 4
    table_mask = np.uint64((1 << 20) - 1)

    def places(hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs of part and diagonal with enough fingerprints, neighbouring diagonals only once."""
        grams = windows(hashes, GRAM)
        low, high = np.searchsorted(index.prints, grams, "left"), np.searchsorted(index.prints, grams, "right")
        hits = sorted(
            (int(index.part[e]), int(at - index.position[e])) for at in np.flatnonzero(high > low) for e in range(low[at], high[at])
        )
        first = 0
        for k in range(1, len(hits) + 1):
            if k == len(hits) or hits[k][0] != hits[first][0] or hits[k][1] > hits[first][1] + BAND:
                part, _ = hits[first]
                _, a, b = index.parts[part]
                if k - first >= sure * (b - a) - 1:
                    yield part, hits[(first + k) // 2][1]
                first = k

    def notices(words: np.ndarray) -> Iterator[tuple[Match, float, str]]:
        """All notices in one document, the ones with the most matched words first, without overlaps."""
        by_template = defaultdict(list)
        for part, diagonal in places(words):
            k, a, b = index.parts[part]
            match = Match(*align(index.templates[k].words[a:b], words, diagonal))
            if match.matched >= coverage / 2 * (b - a):
                by_template[k].append((match, part))
        found = []
        for k, parts in by_template.items():
            name, template, telling = index.templates[k]
            for match in _chained(parts):
                share = match.matched / len(template)
                if share >= coverage and all(_holds(words[match.start : match.end], t) for t in telling):
                    found.append((match, share, name))
        taken: list[Match] = []
        for match, share, name in sorted(found, key=lambda f: (-f[0].matched, -f[1], f[0].start, f[2])):
            if all(match.end <= t.start or match.start >= t.end for t in taken):
                taken.append(match)
                yield match, share, name

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(int(table_mask) + 1, bool)
        table[index.prints & table_mask] = True
        for batch in batches:
            rows, found = [], []
            for first, _, data, offsets in text_slices(batch["text"]):
                words = words_of(data, offsets, ALPHANUMERIC)
                grams = windows(words.hashes, GRAM)
                possible = np.flatnonzero(table[grams & table_mask])
                possible = possible[np.isin(grams[possible], index.prints)]
                near = np.unique(np.searchsorted(words.offsets, possible, "right") - 1)
                for row in near.tolist():
                    a, b = words.offsets[row], words.offsets[row + 1]
                    for match, share, name in notices(words.hashes[a:b]):
                        text = data[offsets[row] : offsets[row + 1]]
                        bytes_at = words.starts[a + match.start] - offsets[row], words.ends[a + match.end - 1] - offsets[row]
                        span = [int(np.count_nonzero((text[:x] & 0xC0) != 0x80)) for x in bytes_at]
                        rows.append(first + row)
                        found.append((name, *span, int(match.matched), float(share)))
            if rows:
                columns = [pa.array(c) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(rows)), *columns], names=["doc_id", "license", "start", "end", "matched_words", "coverage"]
                )

    return run


def license_notices(documents: DataFrame, templates: Mapping[str, str] | None = None, coverage: float = 0.8) -> DataFrame:
    """License notices and texts of which at least the share ``coverage`` of the words is found in order.

    Returns ``doc_id``, ``license``, ``start`` and ``end`` (characters), ``matched_words`` and ``coverage``, one
    row for each notice.  Of overlapping notices the one with the most matched words is returned.
    Case, punctuation and line breaks don't matter.  ``templates`` are ``known_templates`` unless given;
    words in braces must stand in the document unchanged and side by side.

    Null, empty and wordless texts have no notices.  Repeated rows are scanned one by one, and
    other columns are ignored.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        _scanned(build_index(known_templates() if templates is None else templates), coverage),
        f"doc_id {id_type}, license string, start long, end long, matched_words long, coverage double",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents table."""
    return license_notices(read_documents(spark, data_dir))
