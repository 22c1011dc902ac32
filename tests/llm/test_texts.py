"""Operators on documents against brute force, round trips and held-out rows.

All texts here are made up for the tests.
"""

import os
import random
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from phraselab.llm import (decontaminate, language_id, license_scan, line_quality, ngram_join, sharding,
                           subword, token_counts)
from phraselab.llm.winnowing import words_of

DOCS = "doc_id long, text string, lang string, component_id string, ids int"


def frame(spark, texts, langs=None):
    """Documents with extra columns whose names clash with results."""
    return spark.createDataFrame([(i, t, (langs or {}).get(i), "x", 1) for i, t in texts], DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [[rng.choice(words) for _ in range(rng.randint(1, 120))] for _ in range(12)]
    out = []
    for doc in base:
        for _ in range(5):
            copy = list(doc)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy))
    odd = [None, "", " \t\n", "one", "ONE", "one two", "é ü \U0001f600 Ærø", "a" * 3000, "w1 " * 2000]
    return list(enumerate(out + odd + out[:2], start=1)) + [(None, "one two"), (None, None)]


def brute_groups(texts, width, percent):
    sets = {}
    for i, t in texts:
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    low = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    low[a] = low[b] = min(low[a], low[b])
    return sets, low


@pytest.mark.parametrize("crowd", [32, 1])
def test_ngram_groups_equal_brute_force(spark, texts, crowd, monkeypatch):
    monkeypatch.setattr(ngram_join, "CROWD", crowd)
    known = [(i, t) for i, t in texts if i is not None]
    got = ngram_join.ngram_jaccard_components(frame(spark, known), 3, 80).collect()
    sets, low = brute_groups(known, 3, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), low[i]) for i in low}
    assert len(got) == len(known)


def test_links_of_a_large_group_are_not_all_listed(spark, monkeypatch):
    # made-up near copies of one text; those with two changed words link only with those with one
    rng, base = np.random.default_rng(3), [f"w{i}" for i in range(200)]
    rows = []
    for i in range(600):
        words = list(base)
        for at in rng.choice(200, 1 if i % 10 == 0 else 2, replace=False):
            words[at] = base[rng.integers(200)]
        rows.append((i, " ".join(words)))
    listed, store = [], ngram_join.materialize_small

    def noted(df, name, n):
        stored = store(df, name, n)
        listed.append(stored.count() if name == "pairs" else 0)
        return stored

    monkeypatch.setattr(ngram_join, "materialize_small", noted)
    got = ngram_join.ngram_jaccard_components(frame(spark, rows), 3, 90).collect()
    assert len(got) == 600 and {r.component_id for r in got} == {0}
    assert sum(listed) < 10 * len(rows)


def test_documents_far_from_their_group_do_not_meet_all_of_it(spark, monkeypatch):
    # made-up copies of one text: a third have few changed words and link, the others have too many to link with any
    rng, base = np.random.default_rng(4), [f"w{i}" for i in range(2000)]
    rows = []
    for i in range(180):
        words = list(base)
        for at in rng.choice(2000, 4 if i % 3 == 0 else 60, replace=False):
            words[at] = base[rng.integers(2000)]
        rows.append((i, " ".join(words)))
    listed, store = [], ngram_join.materialize_small

    def noted(df, name, n):
        stored = store(df, name, n)
        listed.append(stored.count() if name == "pairs" else 0)
        return stored

    monkeypatch.setattr(ngram_join, "materialize_small", noted)
    got = ngram_join.ngram_jaccard_components(frame(spark, rows), 5, 80).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: 0 if i % 3 == 0 else i for i in range(180)}
    assert sum(listed) < 10 * len(rows)


def test_odd_cells_never_exceed_the_difference():
    rng = np.random.default_rng(5)
    for size in (1, 40, 3000):
        pool = rng.integers(0, 1 << 64, size=2 * size, dtype=np.uint64)
        x, y = (np.unique(rng.choice(pool, size)) for _ in range(2))
        differing = np.bitwise_count(ngram_join._odd_cells(x) ^ ngram_join._odd_cells(y)).sum()
        assert differing <= len(np.setxor1d(x, y))


def test_benchmark_spans_equal_brute_force(spark, texts):
    long = " ".join(f"w{i}" for i in range(30))
    bench = [(1, long), (2, "One two"), (3, None), (4, "..."), (None, long), (5, "zz " * 12)]
    docs = [*texts, (900, f"zz {long[:60]} x"), (901, f"x, {long}! {long}"), (902, "zz " * 11)]
    for block_bytes in (1 << 20, 40):
        got = decontaminate.benchmark_overlap(
            frame(spark, docs), spark.createDataFrame(bench, "item_id long, text string"), 10, block_bytes).collect()
        assert len(got) == len(docs)
        found = {r.doc_id: (r.n_words, [tuple(s) for s in r.spans], r["items"]) for r in got if r.doc_id}
        assert found[900][2] == [1] and len(found[900][1]) == 1
        assert found[901] == (61, [(1, 61)], [1])
        assert found[902] == (11, [(0, 11)], [5])
        for i, t in texts:
            if i and words_of(t) == [b"one", b"two"]:
                assert found[i] == (2, [(0, 2)], [2])


def test_licenses_survive_small_changes(spark):
    docs = [(1, "foo bar.\nReleased under the MIT License.\nbaz"), (2, "Licensed under the Apache public License, Version 2.0"),
            (3, "the license of the apache"), (4, None), (5, "")]
    got = {(r.doc_id, r.license, r.start, r.end) for r in license_scan.find_licenses(frame(spark, docs)).collect()}
    assert got == {(1, "MIT", 2, 7), (2, "Apache-2.0", 0, 9)}


def test_licenses_are_told_from_their_relatives(spark):
    short = {
        "CC-BY-4.0": "Licensed under CC BY 4.0.",
        "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
        "LGPL-2.1": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
                    "General Public License as published by the Free Software Foundation; either version 2.1 of the License",
        "AGPL-3.0": "Licensed under the GNU Affero General Public License, version 3",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
               "granted, provided that the above copyright notice and this permission notice appear in all copies."}
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met:\n * Redistributions of source code must retain the above copyright notice, this list of "
           "conditions and the following disclaimer.\n * Redistributions in binary form must reproduce the above copyright "
           "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
           "with the distribution.\n")
    end = "THIS SOFTWARE IS PROVIDED BY THE AUTHORS"
    name = " * Neither the name of Foo Bar Ltd nor the names of its contributors may be used to endorse or promote products " \
           "derived from this software without specific prior written permission.\n"
    want = [*short.items(), ("BSD-2-Clause", bsd + end), ("BSD-3-Clause", bsd + name + end)]
    both = "Licensed under the MIT License or the Apache License, Version 2.0"
    docs = [*((i, f"some text. {t}\nmore text") for i, (_, t) in enumerate(want)), (100, both), (101, "Licensed under the")]
    got = sorted((r.doc_id, r.license) for r in license_scan.find_licenses(frame(spark, docs)).collect())
    assert got == [*((i, n) for i, (n, _) in enumerate(want)), (100, "Apache-2.0"), (100, "MIT")]


def test_whole_license_files_and_later_versions_are_found(spark):
    gnu = "under the terms of the GNU General Public License as published by the Free Software Foundation"
    want = [("Apache-2.0", "Apache License\n  Version 2.0, January 2004\n  http://www.apache.org/licenses/"),
            ("MIT", "MIT License\n\nCopyright (c) 2020 Foo Bar"), ("MIT", "The MIT License (MIT)\n\nCopyright 2020 Foo Bar"),
            ("CC-BY-SA-3.0", "Text is available under the Creative Commons Attribution-ShareAlike License 3.0"),
            ("GPL-2.0-or-later", "SPDX-License-Identifier: GPL-2.0-or-later"), ("GPL-2.0-only", "SPDX-License-Identifier: GPL-2.0-only"),
            ("GPL-2.0", "SPDX-License-Identifier: GPL-2.0"), ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007"),
            ("GPL-3.0-or-later", f"This program is free software: you can redistribute it and/or modify it {gnu}, either version 3 "
                                 "of the License, or (at your option) any later version."),
            ("GPL-2.0-or-later", "Released under the GNU General Public License, version 2 or later."),
            ("GPL-2.0", "Released under the GNU General Public License, version 2. Or see us later."),
            ("GPL-3.0", "Released under the GPL v3. This is only a test.")]
    got = license_scan.find_licenses(frame(spark, [(i, t) for i, (_, t) in enumerate(want)])).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(i, n) for i, (n, _) in enumerate(want)]


def test_alignment_equals_a_table_of_all_pairs_within_the_band():
    rng = random.Random(3)
    for _ in range(400):
        a, b = ("".join(rng.choices("abcd", k=rng.randint(1, 12))) for _ in range(2))
        at, band = rng.randint(-3, 6), rng.randint(0, 5)

        def most(start, end):
            best = [[0] * (len(a) + 1) for _ in range(end + 1)]
            for j in range(start, end):
                for i in range(len(a)):
                    same = a[i] == b[j] and abs(j - at - i) <= band
                    best[j + 1][i + 1] = max(best[j][i + 1], best[j + 1][i], best[j][i] + same)
            return best[end][-1]

        matched, start, end = license_scan.align(a, b, at, band)
        assert matched == most(0, len(b)) == most(start, end)
        if matched:
            assert most(0, end - 1) < matched and most(start + 1, end) < matched


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    parts = {"aa": ["lo", "mi", "ra", "tu"], "bb": ["sch", "erk", "ung", "ött"]}
    make = lambda k: " ".join("".join(rng.choices(parts[k], k=3)) for _ in range(30))
    learn = [(i, make("ab"[i % 2] * 2)) for i in range(40)]
    known = language_id.learn_prototypes(frame(spark, learn, {i: "ab"[i % 2] * 2 for i, _ in learn}))
    tests = [(1, make("aa")), (2, make("bb")), (3, None), (4, "12 !?"), (None, make("bb")), (5, make("aa") * 3000)]
    got = {r.doc_id: r.lang_pred for r in language_id.identify_language(frame(spark, tests), known).collect()}
    assert got == {1: "aa", 2: "bb", 3: "und", 4: "und", None: "bb", 5: "aa"}
    assert {r.lang_pred for r in language_id.identify_language(frame(spark, tests), {}).collect()} == {"und"}


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(0)
    scores, lengths, moves = rng.normal(size=7), np.array([3, 1, 3]), rng.normal(size=(2, 2))
    good, expected = line_quality.marginals(scores, lengths, moves)
    want, seen, first = [], np.zeros((2, 2)), 0
    for n in lengths:
        paths = [[p >> i & 1 for i in range(n)] for p in range(2 ** n)]
        weight = np.array([np.exp(sum(scores[first + i] * y for i, y in enumerate(p))
                                  + sum(moves[a, b] for a, b in zip(p, p[1:]))) for p in paths])
        weight /= weight.sum()
        want += list(weight @ np.array(paths))
        for w, p in zip(weight, paths):
            for a, b in zip(p, p[1:]):
                seen[a, b] += w
        first += n
    assert np.allclose(good, want) and np.allclose(expected, seen)


def test_quality_separates_held_out_documents(spark):
    rng = random.Random(2)
    good = lambda: "\n".join("It was a plain line of words number " + rng.choice("abcdef") for _ in range(5))
    bad = lambda: "\n".join("$$$ ### BUY!! BUY!! BUY!! %%%" + rng.choice("abcdef") for _ in range(5))
    docs = [(i, (good, bad)[i % 2]()) for i in range(60)] + [(100, None), (101, "")]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(40)] + [(41, None)], "doc_id long, quality int")
    model = line_quality.learn_quality(frame(spark, docs), labels)
    got = {r.doc_id: r.score for r in line_quality.score_quality(frame(spark, docs), model).collect()}
    assert all((got[i] >= 0.3) == (i % 2 == 0) for i in range(40, 60)) and 0 <= got[100] == got[101] <= 1


def test_shards_are_equal_and_gapless(spark, texts):
    for rows in (texts, texts[:3], []):
        got = sharding.shuffled_shards(frame(spark, rows), 4).collect()
        assert len(got) == len(rows)
        slots = [sorted(r.slot for r in got if r.shard == s) for s in range(4)]
        assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1


@pytest.mark.parametrize("n", [1, 2, 3, 7, 100, 1009])
def test_permutation_is_one_to_one(spark, n):
    got = spark.range(n).select(sharding.permuted(F.col("id"), n).alias("p")).toPandas()["p"]
    assert sorted(got) == list(range(n))


def test_context_limits_equal_brute_force(spark):
    lengths = [0, 0, 3, 5, 5, 9000, 70000]
    hist = spark.createDataFrame([(n, lengths.count(n)) for n in set(lengths)], "n_tokens long, n_docs long")
    for r in token_counts.context_limit_table(hist).collect():
        assert r.docs_longer == sum(x > r.n_tokens for x in lengths)
        assert r.tokens_truncated == sum(min(x, r.n_tokens) for x in lengths)
        assert r["quantile"] == pytest.approx(sum(x <= r.n_tokens for x in lengths) / len(lengths))


def test_rows_with_repeated_or_missing_ids_link_by_their_texts(spark):
    words = [f"w{i}" for i in range(200)]
    long, other = " ".join(words), " ".join(f"v{i}" for i in range(200))
    near = " ".join([*words[:-1], "end"])
    rows = [(7, long), (7, other), (3, near), (None, near + " more"), (None, None), (9, "alone")]
    got = ngram_join.ngram_jaccard_components(frame(spark, rows), 5, 80).collect()
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=key) == sorted(
        [(7, 196, 3), (7, 196, 7), (3, 196, 3), (None, 197, 3), (None, 0, None), (9, 1, 9)], key=key)


@pytest.mark.parametrize("max_table", [subword.MAX_TABLE, 400])
def test_encoding_equals_the_formats_library(spark, texts, max_table):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, pieces = SentencePieceProcessor(model_file=path), subword.Pieces.load(path)
    rows = [*texts, (500, "  two  spaces\r\n\ttab, it's 1,000.00 (e.g.) -- ==== 漢字")]
    rows += [(1000 * i + n, f"x {c * n}\ny") for i, c in enumerate("-=# *_.", start=1) for n in (7, 31, 58, 61, 79, 80, 133)]
    got = subword.encode_documents(frame(spark, rows), pieces, decode=True, max_table=max_table).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.decoded == (r.text or "")
        assert r.token_ids == library.encode(r.text or "")


def test_unigram_segmentation_has_the_best_score(spark):
    text, score = ["a", "b", "ab", "ba", "aab", "▁", "▁a"], [-3.0, -3.5, -4.0, -5.0, -6.5, -1.0, -2.5]
    pieces = subword.Pieces([None] * 256 + text, [0.0] * 256 + score, 0, merges=False)
    value = dict(zip(text, score))

    @cache
    def best(word):
        return max((value[word[:i]] + (best(word[i:]) if i < len(word) else 0)
                    for i in range(1, len(word) + 1) if word[:i] in value), default=float("-inf"))
    words = ["▁ab", "aabab", "▁baab", "b", "▁" + "aabab" * 13]
    got = subword.encode_words(spark.createDataFrame(list(enumerate(words)), "hash long, word string"), pieces).collect()
    ranked = pieces.ranked()
    for r in got:
        found = [pieces.text[ranked[i]] for i in r.ranks]
        assert "".join(found) == words[r.hash]
        assert sum(value[p] for p in found) == pytest.approx(best(words[r.hash]))
