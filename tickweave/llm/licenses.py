"""License texts in documents: winnowed fingerprints pick candidates, aligned words confirm them."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Notices by SPDX id, as authors put them into texts and source files. Words in braces tell a license from others and
# must stand in a text exactly.
TEMPLATES = {
    "Apache-2.0": ["This work is licensed under the {Apache License, Version 2.0}.",
                   "Licensed under the {Apache License, Version 2.0} (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "MIT": ["This work is licensed under the {MIT License}.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"],
    "GPL-3.0": ["This work is licensed under the {GNU General Public License, version 3}.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the {GNU General "
                "Public License} as published by the Free Software Foundation, either {version 3} of the License, or (at your "
                "option) any later version."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
    # Without the conditions nothing tells how many clauses follow.
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"],
}
# Names and versions by the first part of the SPDX id; a notice without a version has this part only.
VERSIONED = {
    "GPL": (["GNU General Public License", "GNU GPL", "GPL", "GNU General Public License (GPL)"], ["1.0", "2.0", "3.0"]),
    "LGPL": (["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL",
              "GNU Lesser General Public License (LGPL)"], ["2.0", "2.1", "3.0"]),
    "AGPL": (["GNU Affero General Public License", "Affero General Public License", "GNU AGPL", "AGPL",
              "GNU Affero General Public License (AGPL)"], ["1.0", "3.0"]),
    "GFDL": (["GNU Free Documentation License", "GNU FDL", "GFDL"], ["1.1", "1.2", "1.3"]),
    "Apache": (["Apache License", "Apache Software License", "Apache"], ["1.0", "1.1", "2.0"]),
    "MPL": (["Mozilla Public License", "MPL"], ["1.0", "1.1", "2.0"]),
    "EPL": (["Eclipse Public License", "EPL"], ["1.0", "2.0"]),
    "EUPL": (["European Union Public License", "EUPL"], ["1.0", "1.1", "1.2"]),
    "CDDL": (["Common Development and Distribution License", "CDDL"], ["1.0", "1.1"]),
    "Artistic": (["Artistic License"], ["1.0", "2.0"]),
    "BSL": (["Boost Software License"], ["1.0"]),
    "OFL": (["SIL Open Font License", "Open Font License", "SIL OFL"], ["1.0", "1.1"]),
    "CC0": (["CC0", "Creative Commons Zero"], ["1.0"]),
}
for _id, _long in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                   "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                   "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    VERSIONED[f"CC-{_id}"] = ([f"CC {_id}", f"Creative Commons {_long}", f"Creative Commons {_id}"], ["1.0", "2.0", "2.5", "3.0", "4.0"])
NAMED = {
    "MIT": ["MIT License", "MIT/X11 License", "Expat License"], "MIT-0": ["MIT No Attribution License", "MIT-0 License"],
    "ISC": ["ISC License"], "Zlib": ["zlib License"], "Unlicense": ["Unlicense"], "WTFPL": ["WTFPL"], "NCSA": ["NCSA License"],
    "0BSD": ["Zero-Clause BSD License", "0BSD License", "BSD Zero Clause License"], "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License",
                     "BSD 2-Clause Simplified License", "BSD-2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License",
                     "BSD 3-Clause New or Revised License"],
    "BSD-4-Clause": ["BSD 4-Clause License", "4-Clause BSD License", "Original BSD License"],
    "PostgreSQL": ["PostgreSQL License"], "PSF-2.0": ["Python Software Foundation License", "PSF License"],
}
LEADS = ["This work is licensed under the", "Licensed under", "Licensed under the", "Released under", "Released under the",
         "Distributed under", "Distributed under the", "Available under", "Available under the", "Published under the",
         "Under the terms of", "Under the terms of the", "Under the terms and conditions of the"]
MINOR = re.compile(r"\.0*[1-9]")
LONG = 400  # words
WORD = re.compile(r"[^\W_]+")


def usual_notices() -> dict[str, list[str]]:
    """Short notices of every known license and version, by SPDX id."""
    exact: dict[str, set[str]] = defaultdict(set)
    for family, (names, versions) in VERSIONED.items():
        for name in names:
            if name != "Apache":  # also a project
                exact[family].add(name)
            for version in versions:
                for v in {version, version.removesuffix(".0")}:
                    exact[f"{family}-{version}"] |= {f"{name} {v}", f"{name} v{v}", f"{name} v {v}", f"{name} version {v}",
                                                     f"{name}v{v}", f"version {v} of the {name}"}
        for version in versions:
            exact[f"{family}-{version}"].add(f"SPDX-License-Identifier: {family}-{version}")
    for license_id, names in NAMED.items():
        exact[license_id] |= {*names, f"SPDX-License-Identifier: {license_id}"}
    found: dict[str, list[str]] = {}
    for license_id, phrases in exact.items():
        spelled = sorted(phrases | {p.replace("License", "Licence") for p in phrases if not p.startswith("SPDX")})
        found[license_id] = [f"{{{p}}}" if p.startswith("SPDX") else f"{lead} {{{p}}}"
                             for p in spelled for lead in ([""] if p.startswith("SPDX") else LEADS)]
    # The Free Software Foundation's notice for source files, in its older and newer wording.
    for family in ("GPL", "LGPL", "AGPL"):
        names, versions = VERSIONED[family]
        for name in names[:2] if family == "LGPL" else names[:1]:
            for version in versions:
                found[f"{family}-{version}"] += [
                    f"you can redistribute it and/or modify it under the terms of the {{{name}}} as published by the Free Software "
                    f"Foundation; either {{version {version.removesuffix('.0')}}} of the License, or (at your option) any later version."]
    return found


def all_templates() -> dict[str, list[str]]:
    """Notices and full texts of common licenses, by SPDX id."""
    found = usual_notices()
    for license_id, texts in TEMPLATES.items():
        found.setdefault(license_id, []).extend(texts)
    for file in resources.files("tickweave.llm").joinpath("license_texts").iterdir():
        found.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text(encoding="utf-8"))
    return found


def hashes(words: list[str], size: int) -> list[int]:
    return [xxhash.xxh3_64_intdigest(" ".join(words[i:i + size])) for i in range(max(1, len(words) - size + 1))]


def winnow(grams: list[int], window: int) -> list[int]:
    """Places of the least hash of every window: two texts that share a window of grams share one of them."""
    span = min(window, len(grams))
    return sorted({min(range(i, i + span), key=lambda j: (grams[j], -j)) for i in range(len(grams) - span + 1)})


def align(template: list[str], words: list[str], shift: int, band: int) -> tuple[int, int, int]:
    """Best local alignment within ``band`` of a diagonal: matched words, first word and end in ``words``.

    A match scores 2, a wrong, missing or added word -1.
    """
    best, width = (0, 0, 0, 0), 2 * band + 1
    above = [(0, 0, 0)] * (width + 2)  # score, matched words, first word
    for i, expected in enumerate(template):
        row = [(0, 0, 0)] * (width + 2)
        for k in range(1, width + 1):
            j = i + shift + k - band - 1
            if not 0 <= j < len(words):
                continue
            score, matched, first = above[k]
            if expected == words[j]:
                step = (score + 2, matched + 1, first if score else j)
            else:
                step = (score - 1, matched, first)
            for s, m, f in (above[k + 1], row[k - 1]):
                if s - 1 > step[0]:
                    step = (s - 1, m, f)
            row[k] = step if step[0] > 0 else (0, 0, 0)
            if row[k][0] > best[0]:
                best = (row[k][0], row[k][1], row[k][2], j + 1)
        above = row
    return best[1:]


def _words(text: str) -> list[str]:
    return [w.lower() for w in WORD.findall(text)]


class LicenseIndex:
    """Templates by the words they must hold exactly, and long or unmarked ones by their winnowed word grams."""

    def __init__(self, templates: dict[str, list[str]], size: int = 3, window: int = 3, band: int = 8):
        self._size, self._band = size, band
        self._templates, self._exact, self._least, self._counts = [], [], [], []
        self._index: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._phrases: dict[str, dict[tuple[str, ...], list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        self._starts = set()  # only these words can begin an indexed gram
        for name, texts in templates.items():
            for text in texts:
                t, words = len(self._templates), _words(text)
                marked = list(re.finditer(r"\{([^{}]+)\}", text))
                exact = [tuple(_words(m[1])) for m in marked]
                self._templates.append((name, words))
                self._exact.append(exact)
                self._counts.append(Counter(words))
                self._least.append(1)
                if exact and len(words) <= LONG:
                    self._phrases[exact[0][0]][exact[0]].append((t, len(_words(text[:marked[0].start()]))))
                    continue
                grams = hashes(words, size)
                places = winnow(grams, window)
                for place in places:
                    self._index[grams[place]].append((t, place))
                    self._starts.add(words[place])
                if len(words) > LONG:
                    # With a fifth of the words changed, two fifths of the grams are left.
                    self._least[t] = len(places) // 5

    def _stands(self, phrase: tuple[str, ...], j: int, words: list[str], spans: list[tuple[int, int]], text: str) -> bool:
        """Whether a phrase stands at a word, and no further digit makes its version another one."""
        end = j + len(phrase)
        return tuple(words[j:end]) == phrase and not (phrase[-1][-1].isdigit() and MINOR.match(text, spans[end - 1][1]))

    def find(self, text: str, coverage: float) -> list[tuple[str, float, int, int]]:
        """License, covered share of its template, and start and end in code points; the best per place."""
        spans = [m.span() for m in WORD.finditer(text)]
        words = [text[a:b].lower() for a, b in spans]
        hits: Counter[tuple[int, int]] = Counter()
        for j, word in enumerate(words):
            if word in self._starts:
                gram = xxhash.xxh3_64_intdigest(" ".join(words[j:j + self._size]))
                if gram in self._index:
                    hits.update((t, j - place) for t, place in self._index[gram])
            if word in self._phrases:
                for phrase, places in self._phrases[word].items():
                    if self._stands(phrase, j, words, spans, text):
                        hits.update((t, j - place) for t, place in places)
        found, reach, held, fits = [], {}, Counter(words) if hits else {}, {}
        by_template, joined = sorted(hits), " ".join(words) if hits else ""
        for i, (t, shift) in enumerate(by_template):
            if t in reach and shift - reach[t] <= self._band:
                continue  # the last alignment of this template has covered this diagonal
            name, template = self._templates[t]
            if t not in fits:  # a text without enough of a template's words can't cover it
                fits[t] = (all(" ".join(e) in joined for e in self._exact[t])
                           and sum(min(n, held.get(w, 0)) for w, n in self._counts[t].items()) >= coverage * len(template))
            if not fits[t]:
                continue
            band = max(self._band, len(template) // 100)
            if self._least[t] > 1:
                near, k = 0, i
                while k < len(by_template) and by_template[k][0] == t and by_template[k][1] <= shift + band:
                    near, k = near + hits[by_template[k]], k + 1
                if near < self._least[t]:
                    continue
            reach[t] = shift + band - self._band
            first = max(0, shift - band)
            matched, a, b = align(template, words[first:shift + len(template) + band + 1], shift - first, band)
            a, b = a + first, b + first
            if matched >= coverage * len(template) and all(
                    any(self._stands(e, j, words, spans, text) for j in range(a, b - len(e) + 1)) for e in self._exact[t]):
                found.append((-matched, -matched / len(template), name, a, b))
        taken, out = np.zeros(len(words) + 1, dtype=bool), []
        for _, share, name, a, b in sorted(found):
            if not taken[a:b].any():
                taken[a:b] = True
                out.append((name, -share, spans[a][0], spans[b - 1][1]))
        return sorted(out, key=lambda x: x[2])


def find_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None, coverage: float = 0.8) -> DataFrame:
    """License texts in whole documents: ``doc_id``, ``license``, ``coverage``, ``start`` and ``end``.

    One row per place where at least ``coverage`` of a template's words stand in order, a few wrong, missing or
    added ones allowed; case and punctuation don't matter. Offsets count code points, the end excluded. Where
    templates overlap the one with most words wins. The templates are the library's or the caller's, a fixed set;
    words in braces, such as a name and version, must stand in the text exactly. A notice that gives no version
    has the license's name only, such as "GPL".
    Null and empty texts have no rows. Repeated rows and null ids are searched like any other.
    """
    templates = templates or all_templates()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LicenseIndex(templates)
        for batch in batches:
            rows = [(doc_id, *hit) for doc_id, text in zip(*[c.to_pylist() for c in batch.columns])
                    if text for hit in index.find(text, coverage)]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("doc_id", "license", "coverage", "start", "end"), r)) for r in rows],
                schema=pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("coverage", pa.float64()),
                                  ("start", pa.int64()), ("end", pa.int64())]))

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        search, "doc_id bigint, license string, coverage double, start bigint, end bigint")
