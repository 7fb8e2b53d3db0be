"""Queries that train machine learning models on the link tables and page reviews."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.learning import embeddings, page_models
from linkloom.learning.link_prediction import suggest_links
from linkloom.operators.extract import candidate_links, page_outlinks
from linkloom.queries import inputs
from linkloom.sources.folders import write_table
from linkloom.sources.tables import read_table


def link_spam_classifier(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Predict a spam score for each page, training on the graph features of labelled pages."""
    output_path = inputs.output_folder(spark, output_dir)
    reviews = read_table(spark, tables_dir, "page_reviews")
    return page_models.classify_link_spam(
        inputs.link_graph(spark, tables_dir), reviews, output_path
    )


def page_importance_model(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Predict an importance grade for each page, training on labelled pages."""
    output_path = inputs.output_folder(spark, output_dir)
    reviews = read_table(spark, tables_dir, "page_reviews")
    return page_models.grade_importance(
        inputs.link_graph(spark, tables_dir), reviews, output_path
    )


def page_topic_classifier(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Predict a topic for each page by propagating known topic labels along links."""
    output_path = inputs.output_folder(spark, output_dir)
    reviews = read_table(spark, tables_dir, "page_reviews")
    return page_models.classify_topics(
        inputs.link_graph(spark, tables_dir), reviews, output_path
    )


def link_prediction(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Suggest five new links per page. The page records are used only for evaluation."""
    output_path = inputs.output_folder(spark, output_dir)
    evaluation_links = candidate_links(
        page_outlinks(read_table(spark, tables_dir, "page_records"))
    )
    return suggest_links(
        inputs.link_graph(spark, tables_dir), output_path, evaluation_links
    )


def page_embeddings(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a 32-dimensional embedding for each linked page, for similarity search and as model features."""
    output_path = inputs.output_folder(spark, output_dir)
    vectors = embeddings.compute_page_embeddings(inputs.link_graph(spark, tables_dir))
    return write_table(vectors, output_path)
