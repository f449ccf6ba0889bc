"""Licence notices in text, by the Dice coefficient over word pairs.

Every window of a text is compared with licence templates: full licence texts (``licences/``), the
headers of source files and short statements. Two texts can only be similar when they share enough
word pairs, so windows are only compared where a template's pairs lie close enough together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from importlib.resources import files
from itertools import chain, product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.llm.text import text_slices

SIMILARITY = 0.75

#: Headers and usual extracts of licences, by SPDX identifier. A notice must hold what stands in braces.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the {Apache License, Version 2.0} (the License); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "Released {under the MIT License}.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:",
    ],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy of the MPL was not distributed with "
        "this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "BSL-1.0": [
        "Distributed under the {Boost Software License, Version 1.0}. (See accompanying file LICENSE_1_0.txt or copy at http://www.boost.org/LICENSE_1_0.txt)",
    ],
}
GNU = {"GPL": "General Public License", "LGPL": "Lesser General Public License", "AGPL": "Affero General Public License"}
GNU_VERSIONS = {"GPL": ("1.0", "2.0", "3.0"), "LGPL": ("2.0", "2.1", "3.0"), "AGPL": ("3.0",)}
GNU_HEADERS = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {{GNU {name}}} as published "
    "by the Free Software Foundation, either {{version {version}}} of the License, or (at your option) any later version.",
    "This program is free software; you can redistribute it and/or modify it under the terms of the {{GNU {name} version {version}}} "
    "as published by the Free Software Foundation.",
)
#: What licences are called in short statements.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0", "Apache Software License 2.0", "Apache v2"],
    "MIT": ["MIT License", "MIT Licence", "MIT"],
    "MIT-0": ["MIT No Attribution License", "MIT-0"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License", "Revised BSD License"],
    "ISC": ["ISC License", "ISC"],
    "Zlib": ["zlib License", "zlib/libpng License"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0", "CC0", "Creative Commons Zero v1.0", "Creative Commons CC0 1.0"],
    "BSL-1.0": ["Boost Software License 1.0", "Boost Software License, Version 1.0", "Boost Software License"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License, Version 1.0", "Eclipse Public License - v 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, Version 2.0", "Eclipse Public License - v 2.0"],
    "Artistic-2.0": ["Artistic License 2.0", "Artistic License, Version 2.0"],
} | {
    f"{kind}-{v}": [f"{name} {form}{v}" for name in ("Mozilla Public License", "MPL") for form in ("", "Version ", "v. ", "v")]
    for kind, v in (("MPL", "1.1"), ("MPL", "2.0"))
} | {
    f"GFDL-{v}": [f"{name} {form}{v}" for name in ("GNU Free Documentation License", "GFDL") for form in ("", "Version ", "v")] for v in ("1.1", "1.2", "1.3")
}
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
STATEMENTS = (
    "Licensed {{under the {}}}", "Released {{under the {}}}", "Licensed {{under {}}}", "Licensed {{under a {}}}", "Licensed {{under an {}}}",
    "Licensed {{under the terms of the {}}}", "{{OSI Approved {}}}",
    "Licensed {{under either of {}}}", "Licensed {{under either of the {}}}", "Licensed {{under either the {}}}", "Licensed {{under both the {}}}",
)
#: A further licence counts where it directly follows a notice; such templates start with a plus.
FURTHER = ("+{{or {}}}", "+{{or the {}}}", "+{{and {}}}", "+{{and the {}}}")
#: What stands before a notice that is denied ("not licensed under"), but for "not only".
DENIAL = re.compile(r"(?i)(?:\b(?:not|never|cannot|no\s+longer)|n['\u2019]t)\s+(?:(?!only|just|merely|solely)\w+\s+)?$")

WORD = re.compile(r"[^\W_]+")
TELLING = re.compile(r"\{([^}]*)\}")


def _templates() -> dict[str, list[str]]:
    """All templates by SPDX identifier: notices, GNU headers, short statements and full texts."""
    found = {name: list(texts) for name, texts in NOTICES.items()}
    names = {name: list(own) for name, own in NAMES.items()}
    for kind, title in GNU.items():
        titles = [f"GNU {title}", f"GNU {kind}", kind, f"GNU {title} ({kind})"]
        for version in GNU_VERSIONS[kind]:
            short = version.removesuffix(".0")
            forms = {f"{form}{v}" for form in ("version ", "v", "") for v in (short, version)}
            own = [f"{t} {form}" for t in titles for form in sorted(forms)] + [f"version {short} of the {t}" for t in titles]
            names[f"{kind}-{version}"] = own + [f"{kind}v{short}"]
            headers = [h.format(name=t, version=short) for h in GNU_HEADERS for t in (title, "Library General Public License")[: 1 + (kind == "LGPL")]]
            found.setdefault(f"{kind}-{version}", []).extend(headers)
        # Without a version, the licence lets the recipient choose any that was published.
        names.setdefault(f"{kind}-{GNU_VERSIONS[kind][0]}" + "-or-later" * (kind != "AGPL"), []).extend(titles)
    for (kind, title), version in product(CREATIVE_COMMONS.items(), ("1.0", "2.0", "2.5", "3.0", "4.0")):
        area = {"3.0": " Unported", "4.0": " International"}.get(version, "")
        names[f"CC-{kind}-{version}"] = [f"CC {kind} {version}", f"Creative Commons {title} {version}", f"Creative Commons {title} {version}{area} License"]
    for name, own in names.items():
        tag = "{SPDX-License-Identifier: " + name + "}"
        found.setdefault(name, []).extend([tag, *(s.format(n) for n in dict.fromkeys(own) for s in STATEMENTS)])
    for file in files(__package__).joinpath("licences").iterdir():
        found.setdefault(file.name.removesuffix(".txt"), []).append(re.sub(r"[{}]", " ", file.read_text("utf-8")))
    # The Affero licence is the general one but for its name and a section.
    found["AGPL-3.0"].append("{GNU Affero General}" + re.sub(r"(?i)\bGNU\s+General\b", "GNU Affero General", found["GPL-3.0"][-1]).split("GNU Affero General", 1)[1])
    for name, own in names.items():
        found[name].extend(form.format(n) for n in dict.fromkeys([name, *own]) for form in FURTHER)
    return found


TEMPLATES = _templates()


@dataclass
class Template:
    licence: str
    pairs: np.ndarray  # its different word pairs
    times: np.ndarray  # how often each occurs
    telling: list[np.ndarray]  # the pairs of each phrase that a notice must hold
    size: int
    further: bool  # counts only right after a notice


class LicenceScanner:
    def __init__(self, templates: dict[str, list[str]], similarity: float) -> None:
        self.similarity = similarity
        self.words: dict[str, int] = {}
        parsed = []
        for name, text in ((name, text) for name, texts in templates.items() for text in texts):
            telling = [self._pairs(part) for part in TELLING.findall(text)]
            parsed.append((name, self._pairs(text), telling, text.startswith("+")))
        self.pairs = np.unique(np.concatenate([own for _, own, _, _ in parsed]))
        self.templates = []
        for name, own, telling, further in parsed:
            pairs, times = np.unique(np.searchsorted(self.pairs, own), return_counts=True)
            self.templates.append(Template(name, pairs, times, [np.searchsorted(self.pairs, t) for t in telling], len(own), further))

    def _pairs(self, text: str) -> np.ndarray:
        ids = np.array([self.words.setdefault(w.lower(), len(self.words) + 1) for w in WORD.findall(text)], np.int64)
        return ids[:-1] << 32 | ids[1:]

    def scan(self, texts: list[str]) -> list[list[tuple[str, float, int, int]]]:
        """Licence, similarity, start and length of each text's notices.

        Of overlapping windows, the one that shares most word pairs with its template is the notice. Notices that
        a text denies ("not licensed under") are left out, with the alternatives that follow them.
        """
        words = [WORD.findall(text) for text in texts]
        ends = np.cumsum([len(own) + 1 for own in words])
        spaced = chain.from_iterable(chain(own, ("",)) for own in words)
        ids = np.fromiter(map(self.words.get, map(str.lower, spaced), repeat(0)), np.int64, ends[-1] if len(ends) else 0)
        at = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
        codes = ids[at] << 32 | ids[at + 1]
        pairs = np.searchsorted(self.pairs, codes)
        known = self.pairs[np.minimum(pairs, len(self.pairs) - 1)] == codes
        at, pairs = at[known], pairs[known]
        present = np.zeros(len(self.pairs), dtype=bool)
        present[pairs] = True
        windows, further = [], []
        for t in self.templates:
            if all(present[phrase].all() for phrase in t.telling):
                (further if t.further else windows).extend(self._windows(t, at, pairs, ends))
        kept: list[list[tuple[int, int, str, float]]] = [[] for _ in texts]
        for _, score, first, last, name in sorted(windows):
            own = kept[np.searchsorted(ends, first, side="right")]
            if all(last < a or b < first for a, b, _, _ in own):
                own.append((first, last, name, -score))
        # From left to right, so that one alternative can follow another; of those at one place, the longest.
        for _, score, first, last, name in sorted(further, key=lambda w: (w[2], w)):
            own = kept[np.searchsorted(ends, first, side="right")]
            if any(b == first - 1 for _, b, _, _ in own) and all(last < a or b < first for a, b, _, _ in own):
                own.append((first, last, name, -score))
        out = []
        for text, end, own, notices in zip(texts, ends.tolist(), words, kept):
            places = [m.span() for m in WORD.finditer(text)] if notices else []
            begin = end - len(own) - 1
            spans = [(name, score, places[a - begin][0], places[b - begin][1]) for a, b, name, score in sorted(notices)]
            out.append([(name, score, start, stop - start) for name, score, start, stop in self._granted(text, spans)])
        return out

    @staticmethod
    def _granted(text: str, spans: list[tuple[str, float, int, int]]) -> Iterator[tuple[str, float, int, int]]:
        """The notices that the text does not deny."""
        denied = None
        for name, score, start, stop in spans:
            if DENIAL.search(text, max(start - 60, 0), start) or (denied is not None and not text[denied:start].strip()):
                denied = stop
            else:
                yield name, score, start, stop

    @staticmethod
    def _places(phrase: np.ndarray, at: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Where the pairs of a phrase follow each other."""
        found = np.flatnonzero(pairs[: max(len(pairs) - len(phrase) + 1, 0)] == phrase[0])
        for n in range(1, len(phrase)):
            found = found[(pairs[found + n] == phrase[n]) & (at[found + n] == at[found] + n)]
        return found

    def _windows(self, template: Template, at: np.ndarray, pairs: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, float, int, int, str]]:
        """For each place where a similar window can start, the most similar one: shared pairs and similarity (both negative), first and last word, licence."""
        times = np.zeros(len(self.pairs), np.int64)
        times[template.pairs] = template.times
        own = times[pairs] > 0
        at, pairs = at[own], pairs[own]
        least = template.size * self.similarity / (2 - self.similarity)
        if len(at) < least:
            return
        longest = int(template.size * (2 - self.similarity) / self.similarity)
        phrases = [self._places(phrase, at, pairs) for phrase in template.telling]
        if not all(map(len, phrases)):
            return
        stops = np.searchsorted(at, np.minimum(at + longest, ends[np.searchsorted(ends, at, side="right")]))
        starts = np.flatnonzero(stops - np.arange(len(at)) >= least)
        if not len(starts):
            return
        # A pair counts as shared as often as the template has it: not where that many came before it in the window.
        order = np.argsort(pairs, kind="stable")
        earlier = np.arange(len(order)) - times[pairs[order]]
        repeats = (earlier >= 0) & (pairs[order][earlier] == pairs[order])
        before, after = np.full(len(at), -1), np.full(len(at), np.iinfo(np.int64).max)
        before[order[repeats]] = at[order[earlier[repeats]]]
        after[order[earlier[repeats]]] = at[order[repeats]]
        # A window that could take in one more shared pair on its left is not the most similar one.
        grows = np.zeros(len(at), dtype=bool)
        grows[1:] = (at[1:] == at[:-1] + 1) & (after[:-1] > at[:-1] + longest)
        for k in starts[~grows[starts]].tolist():
            span = slice(k, stops[k])
            shared = np.cumsum(before[span] < at[k])
            scores = 2 * shared / (at[span] - at[k] + 1 + template.size)
            for phrase, places in zip(template.telling, phrases):
                following = np.searchsorted(places, k)
                scores[: places[following] - k + len(phrase) - 1 if following < len(places) else None] = 0
            best = int(scores.argmax())
            if scores[best] >= self.similarity:
                yield -int(shared[best]), -float(scores[best]), int(at[k]), int(at[k + best]) + 1, template.licence


def licence_notices(text: Column, templates: dict[str, list[str]] = TEMPLATES, similarity: float = SIMILARITY) -> Column:
    """``array<struct<licence, similarity, start, length>>``; empty for a null text and one without a notice."""
    kind = "array<struct<licence: string, similarity: double, start: int, length: int>>"

    @F.arrow_udf(kind)
    def notices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenceScanner(templates, similarity)
        row = pa.struct([("licence", pa.string()), ("similarity", pa.float64()), ("start", pa.int32()), ("length", pa.int32())])
        names = [f.name for f in row]
        for column in batches:
            rows = [[dict(zip(names, n)) for n in found] for texts in text_slices(column) for found in scanner.scan(texts)]
            yield pa.array(rows, pa.list_(row))

    return notices(text)
