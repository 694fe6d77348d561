"""Vector codes against Lloyd's rounds written out in plain numpy, on vectors made up for the test."""

import numpy as np
import pytest

from duelframe.llm.codebooks import codebooks_digest, encode_vectors, train_codebooks, with_label_error

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_rounds(vectors, parts, entries, rounds):
    x = np.floor(np.array(vectors, float) * 4096).astype(int).reshape(len(vectors), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for r in range(rounds + 1):
        distance = ((x[:, :, None, :] - books[None]) ** 2).sum(axis=3)
        entry = distance.argmin(axis=2)
        for p, e in np.ndindex(books.shape[:2]) if r < rounds else ():
            if (entry[:, p] == e).any():
                books[p, e] = x[entry[:, p] == e, p].sum(axis=0) // (entry[:, p] == e).sum()
    return books, entry, distance.min(axis=2).sum(axis=1)


@pytest.mark.parametrize("n", [3, 400])
def test_codes_equal_plain_rounds(spark, n):
    dice = np.random.default_rng(n)
    vectors = dice.normal(size=(n, 8)).astype("f4").round(2).tolist()
    vectors[1] = vectors[0]
    rows = [(i * 2 - 5, v, None if i % 3 else 1, "clash") for i, v in enumerate(vectors)]
    bad = [(-99, None, 1, ""), (-98, [None] + vectors[0][1:], 1, ""), (-97, [float("nan")] * 8, 1, ""), (-96, [float("-inf")] * 8, 1, "")]
    table = spark.createDataFrame(rows + bad, SCHEMA).repartition(5)
    books, entry, error = plain_rounds(vectors, parts=4, entries=6, rounds=5)
    found = train_codebooks(table, parts=4, entries=6, rounds=5)
    assert (found == books).all()
    got = {r.vec_id: (r.code, r.error, r.label_error) for r in with_label_error(encode_vectors(table, found)).collect()}
    labelled = [r[2] == 1 for r in rows]
    sums = {label: int(sum(e for e, x in zip(error, labelled) if x == label)) for label in (True, False)}
    assert got == {r[0]: ("".join(f"{e:02x}" for e in entry[i]), error[i], sums[labelled[i]]) for i, r in enumerate(rows)}


def test_no_vectors_give_no_codes(spark):
    empty = spark.createDataFrame([(1, None, None, None)], SCHEMA)
    assert train_codebooks(empty) is None and codebooks_digest(None)
    assert with_label_error(encode_vectors(empty, None)).count() == 0


def test_rows_without_an_id_and_repeated_rows_are_encoded(spark):
    table = spark.createDataFrame([(None, [1.0, 2.0], 1, ""), (4, [1.0, 2.0], 1, ""), (4, [1.0, 2.0], 1, "")], SCHEMA)
    assert sorted((r.vec_id or 0, r.error) for r in encode_vectors(table, train_codebooks(table, parts=2)).collect()) == [(0, 0), (4, 0), (4, 0)]
    with pytest.raises(ValueError, match="below"):
        train_codebooks(spark.createDataFrame([(1, [1e9, 0.0], 1, "")], SCHEMA), parts=2)
