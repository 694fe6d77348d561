"""Stages of the corpus pipeline on rows whose doc_ids are missing or come twice."""

import pytest

from corpus_pipeline import different_texts, dissimilar_texts

ONE, TWO, THREE = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")


@pytest.mark.parametrize("stage, kept", [(different_texts, 9), (dissimilar_texts, 4)])
def test_one_row_of_each_text_stays(spark, stage, kept):
    # Made-up rows: texts without an id, one loaded twice, and two texts under one id, of which one has a copy.
    rows = [(None, ONE), (None, ONE), (5, TWO), (5, TWO), (4, THREE), (9, THREE), (None, THREE), (13 - kept, "a text without any copy")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string").repartition(3)
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    want = [(None, ONE), (5, TWO), (kept, THREE), rows[-1]]
    assert sorted((r.text, r.doc_id) for r in found.collect()) == sorted((t, d) for d, t in want)
