from datetime import UTC, datetime
from statistics import multimode

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, reverse, when

from linkloom.learning import link_prediction, page_models
from linkloom.learning.training import TEST_SPLIT_START, build_link_features
from linkloom.queries import inputs
from linkloom.sources.tables import SCHEMAS, read_table
from tests.brute_force import pairwise_auc
from tests.builders import make_dataframe, make_link_graph, rows

JOBS = [
    page_models.classify_link_spam,
    page_models.grade_importance,
    page_models.classify_topics,
]


def predictions(result) -> dict:
    return {row[0]: row[3] for row in rows(result)}


@pytest.fixture
def graph(spark, wikis):
    return inputs.link_graph(spark, wikis["odd"])


@pytest.fixture
def reviews(spark, wikis):
    return read_table(spark, wikis["odd"], "page_reviews")


@pytest.mark.parametrize("job", JOBS)
def test_held_out_labels_do_not_leak_into_predictions(graph, reviews, tmp_path, job):
    altered_labels = {
        "is_spam": ~col("is_spam"),
        "importance": 9 - col("importance"),
        "topic": reverse("topic"),
    }
    is_held_out = col("reviewed_at") >= TEST_SPLIT_START
    altered_reviews = reviews.withColumns(
        {
            name: when(is_held_out, altered_label).otherwise(col(name))
            for name, altered_label in altered_labels.items()
        }
    )
    original = predictions(job(graph, reviews, str(tmp_path / "original")))
    assert predictions(
        job(graph, altered_reviews, str(tmp_path / "altered"))
    ) == pytest.approx(original, abs=1e-9)


def test_saved_spam_model_reproduces_scores_and_auc_is_reported(
    spark, graph, reviews, tmp_path
):
    scores = rows(page_models.classify_link_spam(graph, reviews, str(tmp_path)))
    assert score_with_saved_model(tmp_path, graph, page_models.spam_score()) == {
        row[0]: row[3] for row in scores
    }

    spam_scores, non_spam_scores = (
        [row[3] for row in scores if row[1:3] == ("test", label)]
        for label in (True, False)
    )
    expected_metrics = (
        len(spam_scores) + len(non_spam_scores),
        pytest.approx(pairwise_auc(spam_scores, non_spam_scores)),
    )
    assert rows(spark.read.parquet(str(tmp_path / "quality"))) == [expected_metrics]


def score_with_saved_model(output_dir, graph, prediction_col) -> dict:
    scored = PipelineModel.load(str(output_dir / "model")).transform(
        build_link_features(graph).join(graph.pages, "id")
    )
    return dict(rows(scored.select("title", prediction_col)))


def test_saved_importance_model_reproduces_grades_and_rmse_is_reported(
    spark, graph, reviews, tmp_path
):
    grades = rows(page_models.grade_importance(graph, reviews, str(tmp_path)))
    assert score_with_saved_model(tmp_path, graph, "prediction") == {
        row[0]: row[3] for row in grades
    }

    labels, predicted = np.array([row[2:] for row in grades if row[1] == "test"]).T
    train_mean = np.mean([row[2] for row in grades if row[1] == "train"])
    rmse_values = [
        np.sqrt(np.mean((labels - estimate) ** 2))
        for estimate in (predicted, train_mean)
    ]
    assert rows(spark.read.parquet(str(tmp_path / "quality"))) == [
        pytest.approx((len(labels), *rmse_values))
    ]


def test_topic_accuracy_is_reported(spark, graph, reviews, tmp_path):
    topics = rows(page_models.classify_topics(graph, reviews, str(tmp_path)))
    labels, predicted = np.array([row[2:] for row in topics if row[1] == "test"]).T
    majority_class = min(multimode(row[2] for row in topics if row[1] == "train"))
    expected_metrics = (
        len(labels),
        np.mean(labels == predicted),
        np.mean(labels == majority_class),
    )
    assert rows(spark.read.parquet(str(tmp_path / "quality"))) == [
        pytest.approx(expected_metrics)
    ]


@pytest.mark.parametrize(
    ("month", "expected"),
    [(7, [1.0, 3.0, "stars"]), (8, [0.0, None, None])],
    ids=["one train label", "none"],
)
def test_falls_back_to_constant_prediction_with_too_few_labels(
    spark, tmp_path, month, expected
):
    graph = make_link_graph(spark, [("A", "B")], more_pages=["Alone"])
    reviews = make_dataframe(
        spark,
        [(1, "A", datetime(2024, month, 1, tzinfo=UTC), 3, True, "stars")],
        SCHEMAS["page_reviews"],
    )
    results = [
        predictions(job(graph, reviews, str(tmp_path / job.__name__))) for job in JOBS
    ]
    assert results == [dict.fromkeys(["A", "Alone", "B"], value) for value in expected]
    assert (
        score_with_saved_model(
            tmp_path / "classify_link_spam", graph, page_models.spam_score()
        )
        == results[0]
    )
    assert (
        score_with_saved_model(tmp_path / "grade_importance", graph, "prediction")
        == results[1]
    )


def test_suggests_all_remaining_targets_for_almost_fully_linked_page(spark, tmp_path):
    graph = make_link_graph(
        spark, [("List", f"P{page}") for page in range(100)], more_pages=["Far", "Off"]
    )
    future_links = make_dataframe(
        spark, [("List", "Far"), ("List", "Far"), ("List", "P1")], SCHEMAS["wiki_links"]
    )
    suggestions = link_prediction.suggest_links(graph, str(tmp_path), future_links)
    assert rows(suggestions.select("src", "position", "dst")) == [
        ("List", 1, "Far"),
        ("List", 2, "Off"),
    ]
    assert rows(spark.read.parquet(str(tmp_path / "quality"))) == [(1, 1)]
