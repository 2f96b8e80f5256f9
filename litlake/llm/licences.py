"""Find licence notices in texts by the Dice coefficient over word bigrams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.llm.frames import column
from litlake.llm.text import LETTERS_DIGITS, TextSlice, split_words, text_slices, window_hashes
from litlake.sources.catalog import read_source

DICE = 0.8

_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
    "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS {}BE LIABLE FOR ANY CLAIM, "
    "DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE "
    "SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction"
)
_MIT_CONDITIONS = (
    ", including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
    "notice and this permission notice shall be included in all copies or substantial portions of the Software. "
)
_BSD_OPENING = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
)
_BSD_SOURCE_BINARY = (
    ": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution. "
)
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
    "from this software without specific prior written permission. "
)
_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies. "
_ISC_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES '
    "OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR "
    "ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS "
    "ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)
_ZLIB = (
    "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages "
    "arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including commercial "
    "applications, and to alter it and redistribute it freely, subject to the following restrictions"
)
_PUBLIC_DOMAIN = (
    "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or "
    "distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."
)
_APACHE = "Licensed under the Apache License, Version 2.0"
_APACHE_REST = (
    ' (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at '
    "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the "
    'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.'
)
_MPL = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

# Licence names with whole texts, or for long licences their standard notices.
TEXTS = (
    ("MIT", _MIT_GRANT),
    ("MIT", _MIT_GRANT + _MIT_CONDITIONS + _WARRANTY.format("OR COPYRIGHT HOLDERS ")),
    ("Apache-2.0", _APACHE),
    ("Apache-2.0", f"{_APACHE}; you may not use this file except in compliance with the License."),
    ("Apache-2.0", _APACHE + _APACHE_REST),
    ("BSD", _BSD_OPENING),
    ("BSD-2-Clause", _BSD_OPENING + _BSD_SOURCE_BINARY),
    ("BSD-3-Clause", _BSD_OPENING + _BSD_SOURCE_BINARY + _BSD_NAMES),
    ("ISC", _ISC_GRANT),
    ("ISC", _ISC_GRANT + _ISC_CONDITION + _ISC_WARRANTY),
    ("0BSD", f"{_ISC_GRANT}. {_ISC_WARRANTY}"),
    ("Zlib", _ZLIB),
    ("Unlicense", _PUBLIC_DOMAIN),
    ("MPL-2.0", _MPL),
    ("MPL-2.0", f"{_MPL} If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    *((f"EPL-{version}", "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
       f"{mark}{version}") for version, mark in (("1.0", "v"), ("2.0", ""))),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
)
# The GNU licences by version.
GNU = (
    ("GPL", "General", ("1.0", "2.0", "3.0")), ("LGPL", "Lesser General", ("2.1", "3.0")), ("LGPL", "Library General", ("2.0",)),
    ("AGPL", "Affero General", ("3.0",)),
)
# Licences that a line such as "License: MIT" names, with how people write them.
NAMES = (
    ("MIT", "MIT"), ("ISC", "ISC"), ("BSD", "BSD"), ("0BSD", "0BSD"), ("Zlib", "zlib"), ("Unlicense", "Unlicense"), ("CC0-1.0", "CC0 1.0"),
    ("BSD-2-Clause", "BSD 2-Clause"), ("BSD-3-Clause", "BSD 3-Clause"), ("Apache-2.0", "Apache 2.0"), ("MPL-2.0", "MPL 2.0"),
    ("EPL-1.0", "EPL 1.0"), ("EPL-2.0", "EPL 2.0"), ("GPL-2.0", "GPL 2.0"), ("GPL-3.0", "GPL 3.0"), ("GPL-2.0", "GPLv2"), ("GPL-3.0", "GPLv3"),
    ("LGPL-2.1", "LGPL 2.1"), ("LGPL-3.0", "LGPL 3.0"), ("AGPL-3.0", "AGPL 3.0"),
)
TITLES = (
    ("Apache-2.0", "Apache License 2.0"), ("Apache-2.0", "Apache License, Version 2.0"), ("MPL-2.0", "Mozilla Public License 2.0"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"), ("EPL-1.0", "Eclipse Public License 1.0"), ("EPL-2.0", "Eclipse Public License 2.0"),
)


def gnu_notices(short: str, name: str, version: str) -> list[tuple[str, str]]:
    """The usual wordings that put a work under one version of a GNU licence."""
    number, licence = version.removesuffix(".0"), f"GNU {name} Public License"
    program = "This {} is free software: you can redistribute it and/or modify it under the terms of "
    texts = [f"{licence}, version {number}", f"{licence} v{version}", f"This work is licensed under the {licence}, version {number}."]
    for subject in ("program", "library"):
        opening = program.format(subject)
        texts += [
            f"{opening}the {licence} as published by the Free Software Foundation, either version {number} of the License, or (at your option) any later version.",
            f"{opening}the {licence} version {number} as published by the Free Software Foundation.",
        ]
    return [(f"{short}-{version}", text) for text in texts]


TEMPLATES = (
    *TEXTS, *TITLES,
    *(notice for short, name, versions in GNU for version in versions for notice in gnu_notices(short, name, version)),
    *((short, f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public "
       "License as published by the Free Software Foundation") for short, name, _ in GNU),
    *((licence, wording.format(name)) for licence, name in NAMES
      for wording in ("License: {}", "{} License", "Licensed under the {} License", "Released under the {} License", "SPDX-License-Identifier: {}")),
    *((f"CC-{kind}-{version}", wording.format(f"CC {kind} {version}")) for wording in ("Licensed under {}.", "License: {}")
      for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for version in ("1.0", "2.0", "2.5", "3.0", "4.0")),
)


def _bigrams(part: TextSlice):
    """Words of a slice, the hash of each bigram, and whether it lies within one text."""
    words = split_words(part, LETTERS_DIGITS)
    rows = words.rows
    return words, window_hashes(words.hashes, 2), rows[:-1] == rows[1:]


def _matches(part: TextSlice, templates: list[np.ndarray], least: float) -> Iterator[tuple[int, int, float, int, int, int]]:
    """(text, template, Dice, first word, end, fit) of the best passage from each word on that matches a template.

    The fit is the number of common bigrams less that of all others.
    """
    words, grams, inside = _bigrams(part)
    rows = words.rows
    known = np.unique(np.concatenate(templates)) if templates else np.zeros(0, dtype=np.uint64)
    if not len(known) or not len(grams):
        return
    slot = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    hits = np.flatnonzero((known[slot] == grams) & inside)
    for number, template in enumerate(templates):
        at = hits[np.isin(grams[hits], template)]
        # Dice of sets sized m and n is at most 2 min(m, n) / (m + n): this bounds
        # the passages worth comparing, and which texts are long enough for the template.
        shortest, longest = least / (2 - least) * len(template), (2 - least) / least * len(template)
        at = at[words.counts[rows[at]] - 1 >= shortest]
        reach = np.searchsorted(at, at + int(longest), side="right")
        for i in np.flatnonzero(reach - np.arange(len(at)) >= shortest).tolist():
            text = int(rows[at[i]])
            found: set[int] = set()
            other, best = 0, (0.0, 0, 0)
            previous = int(at[i]) - 1
            for p in at[i:reach[i]].tolist():
                if rows[p] != text:
                    break
                other += len(set(grams[previous + 1:p].tolist())) if p > previous + 1 else 0
                found.add(int(grams[p]))
                previous = p
                dice = 2 * len(found) / (len(found) + other + len(template))
                if dice >= least and dice > best[0]:
                    best = (dice, int(p + 2 - words.first[text]), 2 * len(found) - other - len(template))
            if best[0]:
                yield text, number, best[0], int(at[i] - words.first[text]), *best[1:]


def _finder(named: list[tuple[str, np.ndarray]], least: float):
    kind = pa.list_(pa.struct([("licence", pa.string()), ("dice", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                found: list[dict[str, dict]] = [{} for _ in range(part.rows)]
                taken: list[list[tuple[int, int]]] = [[] for _ in range(part.rows)]
                # Of overlapping passages only the one that fits best counts.
                for text, number, dice, start, end, _ in sorted(_matches(part, [t for _, t in named], least), key=lambda m: (-m[5], -m[2], m[1], m[3])):
                    if any(start < e and b < end for b, e in taken[text]):
                        continue
                    taken[text].append((start, end))
                    name = named[number][0]
                    if dice > found[text].get(name, {"dice": 0.0})["dice"]:
                        found[text][name] = {"licence": name, "dice": dice, "start": start, "end": end}
                listed = [sorted(x.values(), key=lambda m: (-m["dice"], m["licence"])) for x in found]
                yield pa.record_batch(
                    [batch.column(0).slice(part.first_row, part.rows), pa.array(listed, kind)], names=["row", "licences"]
                )

    return find


def find_licences(
    docs: DataFrame, *, keep: tuple[str, ...] = ("doc_id",), templates: tuple[tuple[str, str], ...] = TEMPLATES, dice: float = DICE
) -> DataFrame:
    """Licences that a text names or quotes, one row per input row.

    Texts and templates are reduced to lower-case words. A passage matches a
    template if the Dice coefficient of their sets of word bigrams is ``dice`` or
    more; of overlapping passages the best fit counts. Returns the ``keep`` columns,
    ``licence`` (the best match, null if there is none) and ``licences`` (each with its coefficient and word range,
    the best first; equal ones by name). A null text has none. Documents are
    read once and never shuffled.
    """
    texts = pa.array([text for _, text in templates], pa.string())
    sets: list[np.ndarray] = []
    for part in text_slices(texts):
        words, grams, inside = _bigrams(part)
        rows = words.rows[:-1]
        sets += [np.unique(grams[inside & (rows == r)]) for r in range(part.rows)]
    named = [(name, grams) for (name, _), grams in zip(templates, sets) if len(grams)]
    kept = F.struct(*[column(c).alias(f"keep_{i}") for i, c in enumerate(keep)])
    df = docs.select(kept.alias("row"), column("text").cast("string").alias("text"))
    kind = df.schema["row"].dataType.simpleString()
    found = df.mapInArrow(_finder(named, dice), f"row {kind}, licences array<struct<licence:string,dice:double,start:int,end:int>>")
    return found.select(
        *[F.col(f"row.keep_{i}").alias(c) for i, c in enumerate(keep)], F.get("licences", F.lit(0))["licence"].alias("licence"), "licences"
    )


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences found in every document."""
    return find_licences(read_source(spark, source_dir, "documents"))
