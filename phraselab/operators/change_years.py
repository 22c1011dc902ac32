"""Years in which a phrase's share of all phrases changed for good or spiked.

A phrase has one share per year. Dynamic programming cuts its years into periods of constant share, so that the
squared error plus a price per cut is least. Many phrases go through it at once, as rows of a matrix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from phraselab.operators.cleaning import drop_stopwords, valid_keyed_rows
from phraselab.session import materialize

FIRST_YEAR, LAST_YEAR = 1800, 2008
PRICE = 0.05  # of a cut, as a share of the error without cuts
_TIE = 1e-9
_ROWS = 512


def best_cuts(counts: np.ndarray, totals: np.ndarray, price: float = PRICE) -> np.ndarray:
    """For each row of yearly counts: True where a new period begins.

    The error of a period is the sum of total * (count / total - share) ** 2. At equal cost fewer cuts
    win, then the earlier first cut that differs.
    """
    rows, years = counts.shape
    run = lambda x: np.concatenate([np.zeros((len(x), 1)), np.cumsum(x, axis=1)], axis=1)
    amount, square = run(counts), run(counts ** 2 / totals)
    total = np.append(0, np.cumsum(totals))
    whole = square[:, -1] - amount[:, -1] ** 2 / total[-1]
    flat = whole <= 1e-12 * square[:, -1]
    whole = np.where(flat, 1, whole)[:, None]
    cost = np.zeros((rows, years + 1))  # of the years from i on
    cuts = np.zeros((rows, years + 1), dtype=np.int64)
    following = np.full((rows, years), years)
    for i in range(years - 1, -1, -1):
        ends = np.arange(i + 1, years + 1)
        error = (square[:, ends] - square[:, [i]] - (amount[:, ends] - amount[:, [i]]) ** 2 / (total[ends] - total[i])) / whole
        inner = ends < years
        all_costs = error + cost[:, ends] + price * inner
        number = cuts[:, ends] + inner
        tied = all_costs <= all_costs.min(axis=1, keepdims=True) + _TIE
        best = np.where(tied, number, years + 1).argmin(axis=1)  # the first of the fewest
        at = np.arange(rows)
        cost[:, i], cuts[:, i], following[:, i] = all_costs[at, best], number[at, best], ends[best]
    begins, at = np.zeros((rows, years), dtype=bool), following[:, 0].copy()
    at[flat] = years
    while (open_ := np.flatnonzero(at < years)).size:
        begins[open_, at[open_]] = True
        at[open_] = following[open_, at[open_]]
    return begins


def _changes(years: np.ndarray, totals: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), _ROWS):
                part = batch.iloc[first:first + _ROWS]
                counts = np.zeros((len(part), len(years)))
                sizes = [len(y) for y in part["years"]]
                counts[np.repeat(np.arange(len(part)), sizes),
                       np.searchsorted(years, np.concatenate(part["years"].tolist()))] = np.concatenate(part["counts"].tolist())
                begins = best_cuts(counts, totals)
                begins[:, 0] = True
                row, start = np.nonzero(begins)
                flat = row * len(years) + start
                share = np.add.reduceat(counts.ravel(), flat) / np.add.reduceat(np.tile(totals, len(part)), flat)
                cut = np.flatnonzero(start > 0)
                if len(cut):
                    yield pd.DataFrame({"phrase": part["phrase"].to_numpy(dtype=object)[row[cut]], "year": years[start[cut]],
                                        "share_before": share[cut - 1], "share_after": share[cut]})
    return run


def phrase_change_years(rows: DataFrame) -> DataFrame:
    """(phrase, year, share_before, share_after): the first year of each new period of a phrase.

    Years outside 1800 to 2008 are misprints and don't count, nor do years without any phrase. Phrases whose
    share is best taken as constant have no row.
    """
    keyed = drop_stopwords(valid_keyed_rows(rows)).where((F.col("n") == 2) & F.col("year").between(FIRST_YEAR, LAST_YEAR))
    per_year = keyed.groupBy(F.col("key").alias("phrase"), "year").agg(F.sum("match_count").alias("cnt"))
    series = materialize(per_year.where("cnt > 0").groupBy("phrase").agg(
        F.collect_list("year").alias("years"), F.collect_list(F.col("cnt").cast("double")).alias("counts")), "phrase-years")
    totals = (series.select(F.explode(F.arrays_zip("years", "counts")).alias("x"))
              .groupBy("x.years").agg(F.sum("x.counts")).orderBy("years").collect())  # 209 years at most
    years, sums = np.array([r[0] for r in totals], dtype=np.int32), np.array([r[1] for r in totals])
    return series.mapInPandas(_changes(years, sums), "phrase string, year int, share_before double, share_after double")
