"""Finds license notices in documents.

Winnowed fingerprints of the notice templates form an inverted index. A shared fingerprint fixes a
diagonal, the place where the template would start; an alignment within a band around it then tells
how much of the template is there and where, so changed, missing or added words do not hide a notice.
Related licenses share most of their words, so the words that tell them apart must be there unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from phraselab.llm.winnowing import PassageIndex, batches_of, words_of
from phraselab.llm.words import id_and_text, with_null_ids

_MIT = ("Permission is hereby granted, {free of charge, to any person obtaining a copy} of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
        "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
        "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided ")
_BSD_NAME = ("Neither the name of the copyright holder nor the names of its contributors may be used to {endorse or promote "
             "products derived from this software} without specific prior written permission.")
_ISC = ("Permission to use, copy, modify, and/or distribute this software for any purpose {with or without fee is hereby "
        "granted")

# Whole notices. The words in braces tell the license from its relatives.
NOTICES = [
    ("MIT", _MIT + ", subject to the following conditions: The above copyright notice and {this permission notice shall be "
                   "included} in all copies or substantial portions of the Software."),
    ("MIT-0", _MIT.replace("furnished to", "{furnished to") + ". THE SOFTWARE IS PROVIDED} \"AS IS\""),
    ("BSD-2-Clause", _BSD + "{with the distribution. THIS SOFTWARE IS PROVIDED}"),
    ("BSD-3-Clause", _BSD + "with the distribution. 3. " + _BSD_NAME),
    ("BSD-4-Clause", _BSD + "with the distribution. 3. All {advertising materials mentioning features} or use of this software "
                            "must display the following acknowledgement: This product includes software developed by the "
                            "organization. 4. " + _BSD_NAME),
    ("ISC", _ISC + "}, provided that the above copyright notice and {this permission notice appear} in all copies."),
    ("0BSD", _ISC + ". THE SOFTWARE IS PROVIDED} \"AS IS\""),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to {any person or organization obtaining a copy} of the software "
                "and accompanying documentation covered by this license"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
             "alter it and redistribute it freely, subject to the following restrictions: 1. The {origin of this software must "
             "not be misrepresented}"),
    ("Unlicense", "This is {free and unencumbered software} released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, the author has {waived all copyright and related or neighboring rights} to "
                "this work."),
    *((f"MPL-{v}", f"This Source Code Form is subject to the terms of the {{Mozilla Public License}}, v. {{{v}}}.")
      for v in ("1.1", "2.0")),
    ("MPL-1.1", "The contents of this file are subject to the {Mozilla Public License} Version {1.1}"),
    # the heads of whole license files
    ("Apache-2.0", "{Apache License Version 2.0}, January 2004"),
    ("MIT", "{MIT License Copyright}"), ("MIT", "{MIT License (MIT) Copyright}"), ("ISC", "{ISC License Copyright}"),
    *((f"BSD-{n}-Clause", f"{{BSD {n}-Clause License}} Copyright") for n in (2, 3, 4)),
    ("MPL-2.0", "{Mozilla Public License Version 2.0} 1. Definitions"),
    ("BSL-1.0", "{Boost Software License Version 1.0} August 17th, 2003"),
    ("GPL-2.0", "{GNU General Public License Version 2}, June 1991"),
    ("GPL-3.0", "{GNU General Public License Version 3}, 29 June 2007"),
    ("LGPL-2.0", "{GNU Library General Public License Version 2}, June 1991"),
    ("LGPL-2.1", "{GNU Lesser General Public License Version 2.1}, February 1999"),
    ("LGPL-3.0", "{GNU Lesser General Public License Version 3}, 29 June 2007"),
    ("AGPL-3.0", "{GNU Affero General Public License Version 3}, 19 November 2007"),
]

# Names that follow "licensed under" and the like.
NAMES = [
    ("MIT", "the {MIT} License"), ("ISC", "the {ISC} License"), ("Unlicense", "the {Unlicense}"), ("Zlib", "the {zlib} License"),
    ("MIT-0", "the {MIT No Attribution} License"), ("BSL-1.0", "the {Boost Software License}, Version 1.0"),
    ("CC0-1.0", "{CC0 1.0} Universal"), ("CC0-1.0", "the Creative Commons {CC0 1.0} Universal License"),
    ("CC0-1.0", "the Creative Commons {Zero v1.0} Universal License"), ("0BSD", "the {Zero Clause BSD} License"),
    *((f"BSD-{n}-Clause", f"the {name} License") for n, word, alias in (
        (2, "two", "Simplified"), (3, "three", "New"), (3, "three", "Modified"), (3, "three", "Revised"), (4, "four", "Original"))
      for name in (f"{{BSD {n} Clause}}", f"{{{n} Clause BSD}}", f"{{{word} Clause BSD}}", f"{{{alias} BSD}}")),
    *((f"{short}-{v}", f"the {{{name}}} License{middle} {{{v}}}") for short, name, versions in (
        ("Apache", "Apache", ("1.0", "1.1", "2.0")), ("MPL", "Mozilla Public", ("1.0", "1.1", "2.0")),
        ("EPL", "Eclipse Public", ("1.0", "2.0"))) for v in versions for middle in (", Version", "", " v.")),
]
_GNU = [("GPL", "", "1"), ("GPL", "", "2"), ("GPL", "", "3"), ("LGPL", "Library ", "2"), ("LGPL", "Lesser ", "2"),
        ("LGPL", "Lesser ", "2.1"), ("LGPL", "Lesser ", "3"), ("AGPL", "Affero ", "3")]
for _short, _kind, _v in _GNU:
    _id, _name = f"{_short}-{_v if '.' in _v else _v + '.0'}", f"GNU {_kind}General Public License"
    _terms = ("This program is free software: you can redistribute it and/or modify it under the terms of the "
              f"{{{_name}}} as published by the Free Software Foundation, ")
    NOTICES += [(_id, _terms + f"either {{version {_v}}} of the License"), (f"{_id}-only", _terms + f"{{version {_v} only}}"),
                (f"{_id}-or-later", _terms + f"either {{version {_v}}} of the License, or (at your option) {{any later version}}.")]
    for _more, _said in (("", ""), ("-only", " only"), ("-or-later", " or later"), ("-or-later", " or any later version"),
                         ("-or-later", " or (at your option) any later version")):
        NAMES += [(_id + _more, f"{_form[:-1]}{_said}}}") for _form in (
            f"the {{{_name}}}, {{version {_v}}}", f"the {{{_name}}} {{v{_v}}}", f"{{version {_v}}} of the {{{_name}}}",
            f"the {{GNU {_short}}} {{version {_v}}}", f"the {{{_short} version {_v}}}", f"the {{{_short} v{_v}}}",
            f"the {{{_short}v{_v}}}")]
for _terms in ("", "-NonCommercial", "-ShareAlike", "-NoDerivatives", "-NonCommercial-ShareAlike", "-NonCommercial-NoDerivatives"):
    for _v, _scope in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
        _id = "CC-BY" + re.sub("[a-z]", "", _terms.replace("Commercial", "C")) + f"-{_v}"
        _said = _terms if _v == "4.0" else _terms.replace("Derivatives", "Derivs")
        NAMES.append((_id, f"a Creative Commons {{Attribution{_said} {_v}}} {_scope} License"))
        NAMES.append((_id, f"the Creative Commons {{Attribution{_said}}} License {{{_v}}}"))
        NAMES.append((_id, f"{{{_id}}}"))
NAMES += [(i, f"{{{i}}}") for i in dict.fromkeys(i for i, _ in NAMES) if not i.startswith("CC-")]

# Notices by which texts name their license, with the license's SPDX identifier.
TEMPLATES = [*NOTICES, *((i, f"{verb} under {name}") for verb in (
    "Licensed", "Released", "Distributed", "Available", "This work is licensed") for i, name in NAMES),
    *((i, f"SPDX-License-Identifier: {{{i}}}") for i in dict.fromkeys(i for i, _ in NAMES))]
# Templates of LONG words or more keep one fingerprint per WINDOW; shorter ones keep all.
LONG = 30
WINDOW = 6
MATCH = "license string, template int, coverage double, start long, end long"


def _as_text(ids: np.ndarray) -> str:
    """Word ids as a string with a character per word, which is quick to search."""
    return ids.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")


@cache
def _places(template: str) -> dict[str, int]:
    """The places of each word in the template, as bits."""
    out: dict[str, int] = {}
    for i, w in enumerate(template):
        out[w] = out.get(w, 0) | 1 << i
    return out


def _in_order(template: str, words: str, at: int, band: int) -> tuple[int, int]:
    """Most template words found in order, and how many of the first words that takes."""
    places, most, taken = _places(template), 0, 0
    free = full = (1 << len(template)) - 1  # bit-parallel longest common subsequence: one zero per word found
    wide = (1 << 2 * band + 1) - 1
    for i, w in enumerate(words):
        if not (hit := free & places.get(w, 0)):
            continue
        low = i - at - band  # the first template word within the band
        if hit := hit & (wide << low if low >= 0 else wide >> -low):
            free = ((free + hit) | (free - hit)) & full
            if (found := len(template) - free.bit_count()) > most:
                most, taken = found, i + 1
    return most, taken


def align(template: str, words: str, at: int, band: int) -> tuple[int, int, int]:
    """Most template words found in order near the diagonal: (matched, start, end in words).

    A template word may lie up to ``band`` words from where it would be if the template started at
    ``at``. Gaps are free; of equally good alignments one that ends first is taken, then the one that
    starts latest.
    """
    matched, end = _in_order(template, words, at, band)
    back = _in_order(template[::-1], words[:end][::-1], end - len(template) - at, band)
    return matched, end - back[1], end


def _find_all(keys: list[str], words: str) -> list[int] | None:
    """Places of the words of all ``keys``, which must follow each other; None if one is missing."""
    out, at = [], 0
    for key in keys:
        at = words.find(key, at)
        if at < 0:
            return None
        out += range(at, at + len(key))
        at += len(key)
    return out


def _notices(words: str, hits: set[tuple[int, int]], own: list[str], keys: list[list[str]], band: int,
             least: float) -> list[tuple[int, float, int, int]]:
    """Notices in a document: (template, coverage, start, end).

    ``hits`` has templates and where they would start. Where several templates claim the same
    telling words, the one with the most words matched beyond those missing stays.
    """
    found = []
    for item, at in hits:
        size = len(own[item])
        slack = max(band, size // 4)  # long notices have names and numbers put in
        low = max(0, at - slack)
        near = words[low:at + size + slack]
        if _find_all(keys[item], near) is None:
            continue
        matched, start, end = align(own[item], near, at - low, slack)
        told = _find_all(keys[item], near[start:end])
        if matched >= least * size and told is not None:
            start, end = low + start, low + end
            found.append((size - 2 * matched, -matched / size, item, start, end, [start + t for t in told] or range(start, end)))
    out, taken = [], set()
    for _, coverage, item, start, end, told in sorted(found, key=lambda f: f[:5]):
        if taken.isdisjoint(told):
            taken.update(told)
            out.append((item, -coverage, start, end))
    return sorted(out)


def _scan(index, names: list[str], marked: list[list[str]], band: int, least: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = index.value
        own = [_as_text(t) for t in found.texts]
        keys = [[_as_text(found.ids(words_of(k))) for k in m] for m in marked]
        for batch in batches:
            ids, out = batch["doc_id"].tolist(), []
            for first, texts in batches_of(batch["text"]):
                starts = np.concatenate([[0], np.cumsum([len(w) + 1 for w in texts])])
                words = found.ids([w for t in texts for w in (*t, b"")])
                hits: dict[int, set[tuple[int, int]]] = {}
                for q, item, p in found.candidates(words):
                    d = int(np.searchsorted(starts, q, side="right")) - 1
                    hits.setdefault(d, set()).add((item, q - p - int(starts[d])))
                for d, places in sorted(hits.items()):
                    text = _as_text(words[starts[d]:starts[d + 1] - 1])
                    out += [(ids[first + d], names[item], item, c, s, e)
                            for item, c, s, e in _notices(text, places, own, keys, band, least)]
            yield pd.DataFrame(out, columns=["doc_id", "license", "template", "coverage", "start", "end"])
    return run


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, band: int = 4,
                  min_coverage: float = 0.8) -> DataFrame:
    """License notices of every document.

    ``docs`` has ``doc_id, text``; other columns are ignored. Returns a row per notice found:
    ``doc_id, license, template`` (its place in ``templates``), ``coverage`` (share of the
    template's words matched, in order) and the word range ``start`` to ``end``. Documents
    without a notice, null and empty texts have no row. ``templates`` is part of the program, a
    list of notices, not a table. To be a candidate, a notice of fewer than ``LONG`` words must keep
    three consecutive words, a longer one ``WINDOW + 2``.

    "Only" and "or later" are told apart where the text says so in words, not by a plus sign.

    Words in braces tell a template's license from others and must all be there, each group
    without a gap. Words that tell one license tell no other: of the templates that claim them only
    the best match has a row. An opening that several licenses share is no notice of any of them.
    """
    index = docs.sparkSession.sparkContext.broadcast(PassageIndex(
        [t for _, t in templates], 3, 1, lambda words: WINDOW if words >= LONG else 1))
    marked = [re.findall(r"{([^{}]*)}", t) for _, t in templates]
    return with_null_ids(id_and_text(docs).where("text is not null")
            .mapInPandas(_scan(index, [n for n, _ in templates], marked, band, min_coverage), f"doc_id long, {MATCH}"))
