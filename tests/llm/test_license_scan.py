"""Licence notices in made-up texts, and windows against a comparison of every window with every template."""

from __future__ import annotations

import random
from collections import Counter
from importlib.resources import files

from pyspark.sql import functions as F

from starwright.llm.license_scan import SIMILARITY, TEMPLATES, LicenceScanner, licence_notices


def test_notices(spark):
    mit = TEMPLATES["MIT"][1]
    # Texts made up for this test.
    texts = {
        1: ("Some prose here.\nReleased under the MIT license\nMore prose.", ["MIT"]),
        2: ("A story. Licensed under the Apache License, Version 2.0. The end of it.", ["Apache-2.0"]),
        3: ("word " * 30 + "\n\n" + mit.replace(", ", ",\n") + "\n\nend", ["MIT"]),
        4: ("The licence was under the table, version and all.", []),
        5: (None, []), 6: ("", []), 7: (" \n. !", []), 8: ("x " * 200_000, []),
        9: ("Licensed under CC BY-NC 4.0.\nThis work is licensed under the GNU General Public License, version 3.", ["CC-BY-NC-4.0", "GPL-3.0"]),
    }
    docs = spark.createDataFrame([(i, t, "x") for i, (t, _) in texts.items()], "doc_id long, text string, licence string")
    for row in docs.select("doc_id", "text", licence_notices(F.col("text")).alias("found")).collect():
        assert [n.licence for n in row.found] == texts[row.doc_id][1], row.doc_id
        assert all("icense" in row.text[n.start : n.start + n.length] or n.licence == "MIT" for n in row.found)
    assert docs.limit(0).select(licence_notices(F.col("text"))).count() == 0


def test_common_notices():
    mit = files("starwright.llm").joinpath("licences", "MIT.txt").read_text("utf-8")
    # Notices made up for this test.
    texts = {
        "Licensed under the MIT License.": ["MIT"],
        "This software is released under the MIT License.": ["MIT"],
        "Licensed under the GNU General Public License v3.0.": ["GPL-3.0"],
        "Licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This work is licensed under CC BY-SA 4.0.": ["CC-BY-SA-4.0"],
        "// SPDX-License-Identifier: MPL-2.0": ["MPL-2.0"],
        "/*\n" + "".join(f" * {line}\n" for line in mit.splitlines()) + " */\nint main() {}": ["MIT"],
        "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
        "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\n#\n# It comes without any warranty.": ["GPL-3.0"],
        "Licensed under the MIT License. Licensed under the ISC License.": ["MIT", "ISC"],
        "It falls under the terms of the agreement. The MIT License is popular.": [],
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0", "MIT"],
        "SPDX-License-Identifier: Apache-2.0 OR MIT": ["Apache-2.0", "MIT"],
        "SPDX-License-Identifier: MIT OR Apache-2.0 OR GPL-3.0": ["MIT", "Apache-2.0", "GPL-3.0"],
        "Licensed under the MIT License and the Apache License, Version 2.0.": ["MIT", "Apache-2.0"],
        "Choose Apache or MIT for your own work.": [],
        "The code is not licensed under the MIT License.": [],
        "It isn't released under the MIT License or the ISC License.": [],
        "It is not only licensed under the MIT License.": ["MIT"],
        "This is not free. Licensed under the ISC License.": ["ISC"],
    }
    found = LicenceScanner(TEMPLATES, SIMILARITY).scan(list(texts))
    assert [[name for name, *_ in notices] for notices in found] == list(texts.values())


def test_full_texts_have_their_own_name():
    stored = {f.name.removesuffix(".txt"): "Some prose.\n" + f.read_text("utf-8") + "\nMore." for f in files("starwright.llm").joinpath("licences").iterdir()}
    found = LicenceScanner(TEMPLATES, SIMILARITY).scan(list(stored.values()))
    assert [[name for name, *_ in notices] for notices in found] == [[name] for name in stored]


def test_bounds_lose_no_window():
    draw = random.Random(0)
    template = "a b c a b d e a"
    own = Counter(zip(template.split(), template.split()[1:]))
    scanner, hits = LicenceScanner({"x": [template]}, SIMILARITY), 0
    for _ in range(3000):
        words = draw.choices("abcdez", k=4) + [w for w in template.split() if draw.random() < 0.9] + draw.choices("abcdez", k=4)
        pairs = list(zip(words, words[1:]))
        best = max(2 * (Counter(pairs[i:j]) & own).total() / (j - i + 7) for i in range(len(pairs)) for j in range(i + 1, len(pairs) + 1))
        found = scanner.scan([" ".join(words)])[0]
        assert bool(found) == (best >= SIMILARITY)
        hits += bool(found)
    assert 300 < hits < 2900
