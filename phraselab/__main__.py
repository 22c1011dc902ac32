"""Command-line runner: ``python -m phraselab <job> --data <folder> [--out <folder>]``.

Runs one job over the Parquet tables in ``--data`` and writes its result to ``--out`` as
Parquet (or prints the first rows with ``--show``). ``python -m phraselab --list`` names
the jobs. The session comes from ``spark-submit`` or the usual Spark configuration;
``spark.checkpoint.dir`` must name shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from phraselab.plans import (analysis, batch, change, documents, exports, incremental, judged, splits,
                             streams)
from phraselab.plans.count_files import score_count_files
from phraselab.session import builder

JOBS = {
    "find_phrases": batch.find_phrases_job,
    "top_phrases": batch.top_phrases,
    "union_counts": batch.union_counts,
    "corpus_totals": batch.corpus_totals,
    "phrase_features": batch.phrase_features,
    "smoothed_probabilities": batch.smoothed_probabilities,
    "find_phrases_staged": exports.find_phrases_staged,
    "export_counts": exports.export_counts,
    "export_scores": exports.export_scores,
    "clean_ngram_rows": exports.clean_ngram_rows,
    "quarantine_count_lines": exports.quarantine_count_lines,
    "find_phrases_case_folded": analysis.find_phrases_case_folded,
    "find_phrases_custom_stoplist": analysis.find_phrases_custom_stoplist,
    "find_phrases_strict": analysis.find_phrases_strict,
    "rank_phrases": analysis.rank_phrases,
    "informative_unigrams": analysis.informative_unigrams,
    "collocations_all_years": analysis.collocations_all_years,
    "count_row_quality_report": analysis.count_row_quality_report,
    "phrase_trend": analysis.phrase_trend,
    "phrase_file_spread": analysis.phrase_file_spread,
    "approx_heavy_hitter_ngrams": analysis.approx_heavy_hitter_ngrams,
    "top_phrases_per_year": splits.top_phrases_per_year,
    "top_phrases_per_decade": splits.top_phrases_per_decade,
    "count_ngrams": documents.count_ngrams,
    "top_phrases_from_documents": documents.top_phrases_from_documents,
    "score_documents_against_counts": documents.score_documents_against_counts,
    "phrase_growth_passes": documents.phrase_growth_passes,
    "frequent_long_phrases": documents.frequent_long_phrases,
    "corpus_count_cube": change.corpus_count_cube,
    "phrase_change_years": change.phrase_change_years,
    "spelling_variants": change.spelling_variants,
    "vocabulary_turnover": change.vocabulary_turnover,
    "overlapping_scanner_sessions": change.overlapping_scanner_sessions,
    "judgment_evidence": judged.judgment_evidence,
    "weighted_judgment_consensus": judged.weighted_judgment_consensus,
    "validate_score_weights": judged.validate_score_weights,
    "evaluate_scores_against_judgments": judged.evaluate_scores_against_judgments,
    "learn_score_weights": judged.learn_score_weights,
    "textrank_keywords": judged.textrank_keywords,
    "merge_late_counts": incremental.merge_late_counts,
    "late_row_score_changes": incremental.late_row_score_changes,
    "stream_running_counts": streams.stream_running_counts,
    "stream_phrase_scores": streams.stream_phrase_scores,
    "stream_redelivery_delays": streams.stream_redelivery_delays,
    "late_delta_report": streams.late_delta_report,
}


def main(argv: list[str] | None = None) -> int:
    """Parses the arguments, runs one job and writes or shows its result."""
    p = argparse.ArgumentParser(prog="python -m phraselab", description=__doc__.splitlines()[0])
    p.add_argument("job", nargs="?", help="job to run")
    p.add_argument("--data", help="folder holding the job's Parquet tables")
    p.add_argument("--out", help="folder to write the result to (Parquet); must not exist")
    p.add_argument("--show", type=int, default=0, help="print this many rows instead")
    p.add_argument("--words", nargs="*", default=[], help="word-count files, for score_count_files")
    p.add_argument("--phrases", nargs="*", default=[], help="phrase-count files, for score_count_files")
    p.add_argument("--list", action="store_true", help="list the jobs")
    args = p.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted([*JOBS, "score_count_files"])))
        return 0
    if args.job == "score_count_files":
        if not args.out or not (args.words or args.phrases):
            p.error("score_count_files takes --words, --phrases and --out")
        score_count_files(builder().getOrCreate(), args.words, args.phrases, args.out)
        return 0
    if args.job not in JOBS or not args.data or not (args.out or args.show):
        p.error("give a known job, --data and either --out or --show")
    spark = builder().getOrCreate()
    result = JOBS[args.job](spark, args.data)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        result.write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
