"""Long phrases, change over the years, spelling, sessions and held-out weights against plain versions.

All texts, counts and judgments here are made up for the tests.
"""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from phraselab.functions.text import DEFAULT_STOPWORDS
from phraselab.operators import change_years, long_phrases, sessions, vocabulary
from phraselab.plans import change
from tests.helpers import duck

ROWS = "ngram string, year int, match_count bigint"


def brute_long_phrases(texts, least):
    docs, places = defaultdict(set), defaultdict(int)
    for d, text in enumerate(texts):
        for segment in "".join(c if c.isalpha() or c == " " else "\n" for c in (text or "").lower()).split("\n"):
            words = segment.split()
            for i in range(len(words)):
                for j in range(i + 2, len(words) + 1):
                    phrase = tuple(words[i:j])
                    if not set(phrase) & set(DEFAULT_STOPWORDS):
                        docs[phrase].add(d)
                        places[phrase] += 1
    common = {p: len(d) for p, d in docs.items() if len(d) >= least}
    inner = {q for p, n in common.items() for q in (p[1:], p[:-1]) if common.get(q) == n}
    return {(" ".join(p), len(p), n, places[p]) for p, n in common.items() if p not in inner}


def test_long_phrases_equal_brute_force(spark):
    rng = random.Random(1)
    words = ["red", "Red", "fox", "the", "été", "run", "a", "sky"]
    texts = [" ".join(rng.choice(words) + rng.choice(["", "", "", "", ",", "."]) for _ in range(rng.randint(0, 60))) for _ in range(40)]
    texts += [None, "", "...", "w w w w", "w w w", "w w w w w w"] + ["one long fixed passage of words that all share, never cut short"] * 6
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, words int")
    for least in (2, 5):
        got = [tuple(r) for r in long_phrases.frequent_long_phrases(docs, least).collect()]
        assert len(got) == len(set(got))
        assert set(got) == brute_long_phrases(texts, least)
    assert long_phrases.frequent_long_phrases(docs.limit(0)).collect() == []


def exhaustive_cuts(counts, totals):
    def error(cuts):
        out = 0.0
        for a, b in zip([0, *cuts], [*cuts, len(counts)]):
            share = counts[a:b].sum() / totals[a:b].sum()
            out += (totals[a:b] * (counts[a:b] / totals[a:b] - share) ** 2).sum()
        return out
    whole = error([])
    if whole < 1e-12:
        return []
    options = [list(c) for k in range(len(counts)) for c in combinations(range(1, len(counts)), k)]
    costs = np.array([error(c) / whole + 0.05 * len(c) for c in options])
    return min((c for c, cost in zip(options, costs) if cost <= costs.min() + 1e-9), key=lambda c: (len(c), c))


def test_cuts_equal_exhaustive_search():
    rng = np.random.default_rng(5)
    totals = rng.integers(20, 60, 9).astype(float)
    counts = np.array([np.minimum(totals, rng.choice([0, 1, 5, 15], 9)) for _ in range(60)] + [totals / 4, 0 * totals + 1])
    begins = change_years.best_cuts(counts, totals)
    for row, found in zip(counts, begins):
        assert np.flatnonzero(found).tolist() == exhaustive_cuts(row, totals)
    even = np.array([[0.0, 9, 0, 9, 0]])
    assert np.flatnonzero(change_years.best_cuts(even, np.full(5, 10.0))[0]).tolist() == exhaustive_cuts(even[0], np.full(5, 10.0))


def test_change_years_of_rows(spark):
    rows = [("old new", y, 50) for y in range(1900, 1910)] + [("old new", 1905, 0), ("x y", 1700, 9), (None, 1905, 1), ("the x", 1905, 9)]
    rows += [("late  word", y, 50) for y in range(1905, 1910)]
    frame = spark.createDataFrame(rows, ROWS)
    got = sorted(tuple(r) for r in change_years.phrase_change_years(frame.unionByName(frame)).collect())
    assert got == [("late word", 1905, 0.0, 0.5), ("old new", 1905, 1.0, 0.5)]
    assert change_years.phrase_change_years(frame.limit(0)).collect() == []


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, old[j] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(2)
    words = {"".join(rng.choice("abé") for _ in range(n)) for n in (3, 4, 5, 7, 8, 8, 9, 10) for _ in range(6)}
    for size in (28, 29, 30, 31, 32, 33, 120):
        long = "".join(rng.choice("abcdefgé") for _ in range(size))
        words |= {long, long[:5] + long[6:], "x" + long, "x" + long[:-1] + "y", long[:9] + long[11:], long[3:]}
    totals = {w: rng.randint(1, 4) for w in words}
    rows = [(rng.choice([w, w.upper(), f" {w}"]), 1900, n) for w, n in totals.items()] + [("THE", 1900, 5), (None, 1, 1), ("two words", 1, 1)]
    got = [tuple(r) for r in vocabulary.spelling_variants(spark.createDataFrame(rows, ROWS)).collect()]
    want = set()
    for a, b in combinations(sorted(totals), 2):
        apart, shorter = distance(a, b), min(len(a), len(b))
        if (apart == 1 and shorter >= 4) or (apart == 2 and shorter >= 8):
            word, variant = (a, b) if totals[a] >= totals[b] else (b, a)
            want.add((word, variant, apart, totals[word], totals[variant]))
    assert len(got) == len(set(got)) and set(got) == want


def test_marks_of_words_are_not_broadcast(spark):
    rows = spark.createDataFrame([("harbour", 1900, 3), ("harbor", 1900, 1)], ROWS)
    plan = vocabulary.spelling_variants(rows)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [mark" in plan


def test_overlapping_sessions_equal_brute_force(spark):
    rng = random.Random(3)
    start = datetime(2026, 3, 2, 8)
    rows = [(i, rng.choice("abc"), start + timedelta(minutes=rng.choice([rng.randint(0, 900), 15 * rng.randint(0, 60)])),
             rng.choice(["x", " x ", "y", None, " "]), rng.choice([1900, None, 1901]), rng.choice([1, 2])) for i in range(160)]
    frame = spark.createDataFrame(rows + rows[:40], "delta_id long, producer string, event_time timestamp, ngram string, year int, delta long")
    spans = []
    for who in "abc":
        for t in sorted({r[2] for r in rows if r[1] == who}):
            if spans and spans[-1][0] == who and t - spans[-1][2] <= timedelta(minutes=15):
                spans[-1][2] = t
            else:
                spans.append([who, t, t])
    want = set()
    for a, b in combinations(spans, 2):
        lo, hi = max(a[1], b[1]), min(a[2], b[2])
        if a[0] < b[0] and lo <= hi:
            sent = [{(r[3].strip(), r[4], r[5]) for r in rows if r[1] == s[0] and lo <= r[2] <= hi and (r[3] or "").strip() and r[4]} for s in (a, b)]
            want.add((a[0], b[0], lo, hi, len(sent[0] & sent[1])))
    got = [tuple(r) for r in sessions.overlapping_sessions(frame).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_same_counts_are_grouped_by_numbers_without_sorting_every_pair_of_messages(spark, tiny_dir):
    plan = change.overlapping_scanner_sessions(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate(keys=[pair" in plan and "SortAggregate" not in plan


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_count_cube_has_exact_subtotals(spark, which, tiny_dir, odd_dir):
    folder = tiny_dir if which == "tiny" else odd_dir
    want = {r[:3]: r[3:] for r in duck(folder).execute("""
        SELECT n, decade, source_file, count(*), sum(match_count)::BIGINT, count(DISTINCT key) FROM (
          SELECT least(len(t), 2) AS n, (floor(year / 10) * 10)::INT AS decade, source_file, match_count, array_to_string(t, ' ') AS key
          FROM (SELECT *, regexp_extract_all(ngram, '[^ \\t\\n\\v\\f\\r]+') AS t FROM
                (SELECT * FROM unigram_rows UNION ALL SELECT * FROM bigram_rows)
                WHERE ngram IS NOT NULL AND year IS NOT NULL AND match_count >= 0) WHERE len(t) > 0)
        GROUP BY CUBE (n, decade, source_file)""").fetchall()}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in change.corpus_count_cube(spark, folder).collect()}
    assert got.keys() == want.keys()
    for key, (rows, total, keys) in want.items():
        assert got[key][:2] == (rows, total)
        assert abs(got[key][2] - keys) <= max(1, 0.05 * keys)
