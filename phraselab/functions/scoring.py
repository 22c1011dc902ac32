"""Column expressions for the smoothed language models and the pointwise KL scores.

The foreground and background models are add-one smoothed unigram and bigram models.
Phraseness is the pointwise KL divergence of the foreground bigram model against the
independence model of its two words; informativeness that of the foreground bigram
model against the background one (Tomokiyo and Hurst, 2003).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def add_one(count, total, vocab) -> Column:
    """(count + 1) / (total + vocab) in double precision; a zero denominator raises."""
    return (_col(count) + F.lit(1)).cast("double") / (_col(total) + _col(vocab)).cast("double")


def checked_ratio(num: Column, den: Column, what: str) -> Column:
    """num / den, raising a clear error when den is zero."""
    return F.when(den == 0, F.raise_error(F.lit(f"zero denominator in {what}: "
                                                 "no n-grams of this class survived"))) \
        .otherwise(num / den)


def smoothed(count, total, vocab, what: str) -> Column:
    """Add-one smoothed probability (count + 1) / (total + vocab); a zero denominator raises."""
    den = (_col(total) + _col(vocab)).cast("double")
    return checked_ratio((_col(count) + F.lit(1)).cast("double"), den, what)


def pointwise_kl(p, q) -> Column:
    """p * ln(p / q): one term of a KL divergence, natural log."""
    return _col(p) * F.log(_col(p) / _col(q))


def phraseness(p_fg_xy, p_fg_x, p_fg_y) -> Column:
    """p_fg_xy * ln(p_fg_xy / (p_fg_x * p_fg_y)): how much more often the two words
    occur together than independent words would."""
    return _col(p_fg_xy) * F.log(_col(p_fg_xy) / (_col(p_fg_x) * _col(p_fg_y)))


def informativeness(p_fg_xy, p_bg_xy) -> Column:
    """p_fg_xy * ln(p_fg_xy / p_bg_xy): how much more typical the phrase is of the
    foreground than of the background."""
    return pointwise_kl(p_fg_xy, p_bg_xy)
