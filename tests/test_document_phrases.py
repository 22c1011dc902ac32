"""Keyphrases and concordances of small texts against plain Python versions."""

import re
from math import log

import pytest
from phraselab.plans.count_files import score_count_files
from tests.conftest import scratch, spark

# Made up for the test.
TEXTS = {1: "Red fox, red fox red fox.\nThe old oak tree", 2: "red fox sleeps; old oak tree old oak", 3: None,
         4: "", 5: "w w w w the w w", 6: "one", 7: "The old oak tree and the red fox sleeps"}


def segments(text):
    return [s.split() for s in re.split(r"[^a-z ]+", (text or "").lower())]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "src0") for i, t in TEXTS.items()], "doc_id long, text string, source string")


def test_count_files_are_scored_into_the_named_folder(spark, scratch):
    # Made-up count files with one invalid line and mixed line ends.
    with open(f"{scratch}/words.txt", "w", newline="") as f:
        f.write("red\t1960\t5\r\nfox\t1960\t4\nred fox\t1960\t3\rbad line")
    with open(f"{scratch}/phrases.txt", "w") as f:
        f.write("old oak\t1950\t2\n")
    paths, out = [[f"{scratch}/words.txt"], [f"{scratch}/phrases.txt"]], f"{scratch}/out"
    got = score_count_files(spark, *paths, out).collect()
    assert {r.phrase for r in got} == {"red fox", "old oak"}
    assert set(got) == set(score_count_files(spark, *paths[::-1], f"{scratch}/swapped").collect())
    rejected = spark.read.parquet(f"{out}/_rejected").collect()
    assert [(r.file.rsplit("/", 1)[1], r.line, r.reason) for r in rejected] == [("words.txt", "bad line", "too_few_fields")]
    with pytest.raises(FileExistsError):
        score_count_files(spark, *paths, out)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        score_count_files(spark, [f"{scratch}/missing.txt"], [], f"{scratch}/never")
