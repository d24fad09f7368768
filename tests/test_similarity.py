from collections import Counter

import numpy as np
import pytest

from cinelake.operators.classifier import predict_out_of_fold
from cinelake.plans import catalog, steps
from cinelake.statements import load_statement
from tests.awkward_rows import make_raw_movie
from tests.support import collect_rows, run_sql, write_tables


@pytest.fixture(scope="module")
def movies(small_dir):
    """Return the clean movies' text columns, plus a ``row`` mapping of record number to row index."""
    sql = f"""SELECT record_no, c.id, text, overview
        FROM ({load_statement("clean_movies")}) c
        JOIN ({load_statement("feature_texts")}) USING (record_no)
        JOIN movies_raw USING (record_no)"""
    columns = run_sql(small_dir, sql).to_pydict()
    return columns | {
        "row": {
            record_no: index for index, record_no in enumerate(columns["record_no"])
        }
    }


def compute_matches(spark, data_dir, taglines):
    raw = [
        make_raw_movie(movie_id, tagline=text)
        for movie_id, text in enumerate(taglines, start=1)
    ]
    matches = steps.best_matches(
        spark, write_tables(data_dir, {"movies_raw": raw})
    ).collect()
    return [(neighbor, round(cosine, 6)) for _, neighbor, cosine in sorted(matches)]


def test_ties_are_broken_by_next_movie_then_earliest(spark, tmp_path):
    taglines = ["drama", "comedy", "Drama", "drama", "a", "comedy space", "western"]
    expected = [(3, 1), (6, 0.638709), (4, 1), (1, 1), (6, 0), (2, 0.638709), (1, 0)]
    assert compute_matches(spark, tmp_path, taglines) == expected


def test_single_movie_matches_itself(spark, tmp_path):
    assert compute_matches(spark, tmp_path, ["all alone"]) == [(1, 1)]


def test_movies_without_terms_fall_back_to_next_movie(spark, tmp_path):
    assert compute_matches(spark, tmp_path, [None, "a", ""]) == [(2, 0), (3, 0), (1, 0)]


def test_out_of_fold_prediction_excludes_own_fold_from_training(spark):
    schema = "key long, fold int, label string, text string"
    rows = [
        (1, 0, "sea", "ship"),
        (2, 0, "sea", "wave"),
        (3, 0, "sky", "cloud rain wind"),
    ]
    rows += [(4, 1, None, "cloud rain wind"), (5, 2, None, None)]
    predictions = predict_out_of_fold(spark.createDataFrame(rows, schema), n_folds=4)
    assert dict(predictions.collect()) == {4: "sky", 5: "sea"}


def test_finds_frequent_words_among_many_rare_words(spark, tmp_path):
    taglines = [
        " ".join(
            [
                *(f"rare{n}x{i}" for i in range(40)),
                "",
                f"often{n % 11}",
                f"seldom{n % 24}",
            ]
        )
        for n in range(2000)
    ]
    raw = [
        make_raw_movie(movie_id, tagline=text)
        for movie_id, text in enumerate([*taglines, None])
    ]
    counts = Counter(word for text in taglines for word in text.split(" "))
    data_dir = write_tables(tmp_path, {"movies_raw": raw})
    actual = collect_rows(catalog.approx_frequent_words(spark, data_dir))
    assert {row["word"] for row in actual} == {"", *(f"often{n}" for n in range(11))}
    for row in actual:
        assert row["total_words"] == counts.total()
        assert abs(row["estimate"] - counts[row["word"]]) <= 0.0005 * counts.total()
