"""phraselab: keyphrase analytics on Apache Spark.

Scores two-word phrases of a foreground corpus against a background corpus by
phraseness and informativeness, from word and phrase counts or from documents, and
offers the cleaning, counting, export, streaming and evaluation jobs around that core.
Start with :func:`phraselab.plans.find.find_phrases` or the jobs in :mod:`phraselab.plans`.
"""

__version__ = "0.1.0"
