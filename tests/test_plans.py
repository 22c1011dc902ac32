"""Physical plans: built-in expressions only, no cartesian products, pruned scans."""

from phraselab.operators.counting import ngram_counts
from phraselab.plans.find import count_corpus, scores_of
from phraselab.sources.tables import read_count_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_plan_has_no_python_and_no_cartesian_product(spark, tiny_dir):
    corpus = count_corpus(read_count_rows(spark, tiny_dir))
    plan = _plan(scores_of(corpus))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "BroadcastHashJoin" in plan


def test_count_scan_is_pruned_and_filtered(spark, tiny_dir):
    plan = _plan(ngram_counts(read_count_rows(spark, tiny_dir)))
    assert "ReadSchema: struct<ngram:string,year:int,match_count:bigint>" in plan
    assert "IsNotNull(match_count)" in plan and "GreaterThanOrEqual(match_count,0)" in plan
    assert "BatchEvalPython" not in plan
    # one partial aggregate before the shuffle, one final after it
    assert plan.count("HashAggregate") >= 2
