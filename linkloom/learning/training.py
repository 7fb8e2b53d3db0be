"""Shared training utilities: time-based train/test splits, graph features and metrics reporting."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, log1p, when

from linkloom.operators.degrees import with_degree_stats
from linkloom.operators.graph import LinkGraph
from linkloom.operators.reviews import latest_labels
from linkloom.sources.folders import write_table
from linkloom.sources.scratch import materialize

TEST_SPLIT_START = datetime(2024, 8, 1, tzinfo=UTC)
TRAIN, TEST, UNLABELLED = "train", "test", "none"
MODEL, QUALITY = "model", "quality"

LOW_IN_DEGREE_THRESHOLD = 3

log = logging.getLogger(__name__)


def build_labelled_pages(
    graph: LinkGraph,
    reviews: DataFrame,
    label_name: str,
    test_start: datetime = TEST_SPLIT_START,
) -> DataFrame:
    """Materialize ``(id, title, split, label)`` for every page. Labels from ``test_start`` onwards are held out."""
    split = (
        when(col("label").isNull(), UNLABELLED)
        .when(col("reviewed_at") < test_start, TRAIN)
        .otherwise(TEST)
    )
    pages = graph.pages.join(latest_labels(reviews, label_name), "title", "left")
    return materialize(pages.select("id", "title", split.alias("split"), "label"))


def build_link_features(graph: LinkGraph) -> DataFrame:
    """Return ``id`` and numeric features describing each page's own links and its in-neighbours.

    Features are cast to single precision to mask floating-point differences caused by summation order.
    """
    pages = materialize(
        with_degree_stats(graph.pages.select("id"), graph.links, key="id").drop(
            "status"
        )
    )
    in_reciprocity = col("mutual") / greatest("in_degree", lit(1))
    in_neighbour_features = (
        graph.links.join(pages.withColumnRenamed("id", "src"), "src")
        .groupBy(col("dst").alias("id"))
        .agg(
            log1p(F.sum(1 / col("out_degree"))).alias("votes"),
            log1p(F.sum(col("in_degree") / col("out_degree"))).alias("weighted_votes"),
            avg(log1p("in_degree")).alias("feeder_in_degree"),
            avg(log1p("out_degree")).alias("feeder_out_degree"),
            avg(in_reciprocity).alias("feeder_returned_share"),
            F.max(in_reciprocity).alias("feeder_top_returned_share"),
            avg(col("mutual") / col("out_degree")).alias("feeder_answered_share"),
            avg((col("in_degree") <= LOW_IN_DEGREE_THRESHOLD).cast("int")).alias(
                "obscure_feeder_share"
            ),
        )
    )
    page_features = pages.select(
        "id",
        log1p("in_degree").alias("in_degree"),
        log1p("out_degree").alias("out_degree"),
        in_reciprocity.alias("returned_share"),
        (col("mutual") / greatest("out_degree", lit(1))).alias("answered_share"),
    )
    features = page_features.join(in_neighbour_features, "id", "left").fillna(0.0)
    return features.select(
        "id", *(col(name).cast("float") for name in features.columns[1:])
    )


def report_metrics(metrics_df: DataFrame, output_dir: str) -> dict:
    """Write a single row of metrics to ``<output_dir>/quality``, log it and return it as a dict."""
    metrics = write_table(metrics_df, f"{output_dir}/{QUALITY}").first().asDict()
    log.info("quality of %s: %s", output_dir, metrics)
    return metrics
