"""The one-pass document counting equals counting per year and then running the finder."""

import pytest
from pyspark.sql import functions as F

from phraselab.operators import approximate
from phraselab.operators.cleaning import valid_keyed_rows
from phraselab.sources.tables import read_count_rows, read_table


def test_heavy_hitters_at_the_larger_scale(spark):
    from tests.conftest import data_root
    keyed = valid_keyed_rows(read_count_rows(spark, f"{data_root()}/sf0.1"))
    exact = keyed.groupBy("key").agg(F.sum("match_count").alias("t")).toPandas()
    n = exact.t.sum()
    got = approximate.approx_heavy_hitters(keyed).toPandas().merge(
        exact, left_on="ngram", right_on="key")
    assert set(exact.key[exact.t >= 0.001 * n]) <= set(got.ngram)
    assert (got.t >= 0.0009 * n).all()
    assert ((got.t - got.est_total).abs() <= 0.0001 * n).all()
    assert len(got) == pytest.approx(len(exact[exact.t >= 0.001 * n]), abs=5)
