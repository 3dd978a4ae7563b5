import numpy as np
import pyarrow as pa
import pytest

from pacemark.llm import recipe
from pacemark.llm.ordinal import fit_cumulative_link
from pacemark.llm.quality import train_quality_model
from pacemark.llm.text_features import SparseFeatures, extract_hashed_features
from tests.llm.corpus import (
    to_multiset,
    create_df,
    generate_edge_case_documents,
    generate_text,
)

RATING_SCHEMA = pa.schema({"doc_id": pa.int64(), "grade": pa.int32()})


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(20_000, 3))
    weights = [1.5, -0.5, 0]
    thresholds = [-2, 0.5, 1]
    levels = np.searchsorted(
        thresholds, matrix @ weights + rng.logistic(size=len(matrix))
    )
    fitted = fit_cumulative_link(
        SparseFeatures(*np.nonzero(matrix), matrix.ravel()), 3, levels, penalty=0.1
    )
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.08)


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["same", "same", "", " \n", "Well, é the END", "x"]
    batch = extract_hashed_features(pa.array(texts))
    for row, text in enumerate(texts):
        single = extract_hashed_features(pa.array([text]))
        row_mask = batch.rows == row
        assert (batch.columns[row_mask] == single.columns).all() and (
            batch.values[row_mask] == single.values
        ).all()
        assert row_mask.any() == bool(text.strip())


def test_held_out_predictions_match_labels(spark, data_dir):
    docs_df, labels_df = (
        recipe.read(spark, str(data_dir / "sf0.1"), table)
        for table in ("documents", "labels")
    )
    ratings_df = recipe.labels_to_grades(labels_df)
    model = train_quality_model(
        docs_df, ratings_df.where("doc_id % 3 != 0"), max_ratings=2000
    )
    held_out = (
        model.grade(docs_df.where("doc_id % 3 = 0"), recipe.CLEAN)
        .join(ratings_df, "doc_id")
        .toPandas()
    )
    means = held_out.groupby("grade").mean()
    assert (
        means.keep[recipe.CLEAN] > 0.99
        and means.keep[recipe.TOXIC] < 0.04
        and means.keep[recipe.JUNK] < 0.02
    )
    assert means.expected_grade.tolist() == pytest.approx([0, 1, 2], abs=0.1)


def test_model_handles_arbitrary_grades_and_edge_case_rows(spark):
    # Synthetic reviews: "superb" raises the grade and "awful" lowers it.
    grades = {"awful": -3, "": 10, "superb": 40}
    reviews = [
        (n, f"{generate_text(40, n)} {list(grades)[n % 3]}", "a") for n in range(300)
    ]
    docs_df = create_df(spark, reviews + generate_edge_case_documents())
    ratings = [(n, list(grades.values())[n % 3]) for n in range(240)] + [
        (0, -3),
        (1, None),
        (None, 10),
        (9999, 77),
    ]
    model = train_quality_model(
        docs_df, create_df(spark, ratings + [(1000, -3), (1005, 10)], RATING_SCHEMA)
    )
    assert model.grades == [-3, 10, 40] and model.thresholds[0] < model.thresholds[1]

    predictions = model.grade(docs_df, min_grade=10).collect()
    assert len(predictions) == len(reviews) + len(generate_edge_case_documents())
    for row in predictions:
        if row.doc_id in range(240, 300):
            assert row.expected_grade == pytest.approx(
                list(grades.values())[row.doc_id % 3], abs=2
            )
            assert row.keep == (row.doc_id % 3 > 0)
        if row.doc_id in (1000, 1001, 1002):
            assert row[1:] == (-3, 0, False)
    filtered_df = model.select(docs_df, min_grade=10)
    assert filtered_df.dtypes == docs_df.dtypes and to_multiset(
        filtered_df.select("doc_id")
    ) == to_multiset(row[:1] for row in predictions if row.keep)


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [
        ([], (None, None, True)),
        ([(1, 2)], (2, 1, True)),
        ([(1, 0)], (0, 0, False)),
        ([(1, 0), (1, 2)], (1, 0.5, True)),
    ],
)
def test_model_handles_insufficient_training_data(spark, ratings, expected):
    docs_df = create_df(spark, [(1, "a text", "a")])
    model = train_quality_model(docs_df, create_df(spark, ratings, RATING_SCHEMA))
    assert to_multiset(model.grade(docs_df, min_grade=2)) == to_multiset(
        [(1, *expected)]
    )
    assert model.grade(create_df(spark, []), min_grade=2).collect() == []
