"""Link spam, importance and topic models trained on page reviews.

Each job trains only on labels from the train split, predicts for every page, and writes the
predictions and test-split metrics to its output directory.
"""

import math

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    min_by,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from linkloom.learning.training import (
    MODEL,
    TEST,
    TRAIN,
    build_labelled_pages,
    build_link_features,
    report_metrics,
)
from linkloom.operators.graph import LinkGraph
from linkloom.operators.ordering import with_running_totals
from linkloom.sources.folders import fail_if_exists, write_table
from linkloom.sources.scratch import materialize_with_metrics

PREDICTIONS = "predictions"
EXAMPLES_PER_TASK = 20_000


def classify_link_spam(
    graph: LinkGraph, reviews: DataFrame, output_dir: str, seed: int = 0
) -> DataFrame:
    """Return ``(title, split, label, score)`` with each page's link spam probability from a random forest.

    If all training labels are identical, training is skipped and every page is assigned that value.
    """
    classifier = RandomForestClassifier(
        labelCol="known", numTrees=40, maxDepth=5, minInstancesPerNode=2, seed=seed
    )
    pages = _fit_and_predict(
        build_labelled_pages(graph, reviews, "is_spam"),
        graph,
        classifier,
        spam_score(),
        output_dir,
    )
    predictions = pages.select(
        "title", "split", "label", col("estimate").alias("score")
    )
    scores = write_table(predictions, f"{output_dir}/{PREDICTIONS}")
    report_metrics(_compute_auc(scores.where(col("split") == TEST)), output_dir)
    return scores


def spam_score() -> Column:
    """Extract the spam probability after applying a saved spam model to the output of ``build_link_features``."""
    return vector_to_array(col("probability"))[1]


def grade_importance(
    graph: LinkGraph, reviews: DataFrame, output_dir: str
) -> DataFrame:
    """Return ``(title, split, label, predicted)`` with each page's importance grade predicted by ridge regression."""
    regressor = LinearRegression(labelCol="known", regParam=0.02, solver="normal")
    pages = _fit_and_predict(
        build_labelled_pages(graph, reviews, "importance"),
        graph,
        regressor,
        col("prediction"),
        output_dir,
    )
    predictions = pages.select(
        "title", "split", "label", col("estimate").alias("predicted")
    )
    grades = write_table(predictions, f"{output_dir}/{PREDICTIONS}")
    train_label, test_label = (
        when(col("split") == split, col("label")) for split in (TRAIN, TEST)
    )
    metrics_df = grades.agg(
        count(test_label).alias("test_pages"),
        sqrt(avg((test_label - col("predicted")) ** 2)).alias("rmse"),
        sqrt(var_pop(test_label) + (avg(test_label) - avg(train_label)) ** 2).alias(
            "baseline_rmse"
        ),
    )
    report_metrics(metrics_df, output_dir)
    return grades


def classify_topics(
    graph: LinkGraph,
    reviews: DataFrame,
    output_dir: str,
    steps: int = 3,
    fading: float = 0.8,
) -> DataFrame:
    """Return ``(title, split, label, predicted)`` with each page's topic predicted by label propagation.

    A page splits its label weights among its neighbours, so hubs, which are adjacent to all topics, contribute
    little to each neighbour. Pages that no label reaches fall back to the majority class.
    """
    pages = build_labelled_pages(graph, reviews, "topic")
    seed_labels = pages.where(col("split") == TRAIN).select(
        "id", "label", lit(1.0).alias("weight")
    )
    majority_class = (
        seed_labels.groupBy("label").count().orderBy(desc("count"), "label").first()
    )
    fallback = lit(majority_class["label"] if majority_class else None).cast("string")

    blocks = graph.neighbour_blocks()
    weights = seed_labels
    for _ in range(steps):
        propagated = blocks.send(weights).select(
            "id", "label", fading * col("weight") * col("share")
        )
        weights = (
            seed_labels.union(propagated)
            .groupBy("id", "label")
            .agg(F.sum("weight").alias("weight"))
        )
    top_label = min_by("label", struct(-col("weight").cast("float"), "label"))
    with_top_label = pages.join(
        weights.groupBy("id").agg(top_label.alias("guess")), "id", "left"
    )
    predictions = with_top_label.select(
        "title", "split", "label", coalesce("guess", fallback).alias("predicted")
    )
    topics = write_table(predictions, f"{output_dir}/{PREDICTIONS}")
    metrics_df = topics.where(col("split") == TEST).agg(
        count("*").alias("test_pages"),
        avg((col("label") == col("predicted")).cast("int")).alias("accuracy"),
        avg((col("label") == fallback).cast("int")).alias("baseline_accuracy"),
    )
    report_metrics(metrics_df, output_dir)
    return topics


def _fit_and_predict(
    pages: DataFrame,
    graph: LinkGraph,
    estimator: Estimator,
    prediction_expr: Column,
    output_dir: str,
) -> DataFrame:
    """Fit and save a model, then add an ``estimate`` column to the pages, clamped to the training label range."""
    fail_if_exists(pages.sparkSession, f"{output_dir}/{MODEL}")
    features = build_link_features(graph)
    train_label = when(col("split") == TRAIN, col("label").cast("double"))
    examples, label_stats = materialize_with_metrics(
        pages.withColumn("known", train_label).join(features, "id"),
        count=count("known"),
        least=F.min("known"),
        greatest=F.max("known"),
    )
    if label_stats["least"] == label_stats["greatest"]:
        stages = _build_constant_model_stages(label_stats["least"])
    else:
        feature_cols = [name for name in features.columns if name != "id"]
        assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
        # Tree sampling depends on partitioning and row order, so both must be deterministic for reproducible fits.
        num_partitions = math.ceil(label_stats["count"] / EXAMPLES_PER_TASK)
        train_df = (
            examples.dropna(subset=["known"])
            .repartition(num_partitions, "id")
            .sortWithinPartitions("id")
        )
        clamp_sql = f"least(greatest(prediction, {label_stats['least']}d), {label_stats['greatest']}d)"
        clamp_stage = SQLTransformer(
            statement=f"SELECT * EXCEPT (prediction), {clamp_sql} AS prediction FROM __THIS__"
        )
        stages = [assembler, estimator.fit(assembler.transform(train_df)), clamp_stage]
    model_dir = f"{output_dir}/{MODEL}"
    PipelineModel(stages).save(model_dir)
    # Score with the reloaded model: the fitted one references its SparkSession, which Spark 4.1 cannot serialise.
    return (
        PipelineModel.load(model_dir)
        .transform(examples)
        .withColumn("estimate", prediction_expr)
    )


def _build_constant_model_stages(label: float | None) -> list[Transformer]:
    """Build pipeline stages that predict a constant label, or null, with the same output columns as a fitted model."""
    label_sql = "double(NULL)" if label is None else f"{label}d"
    columns_sql = f"{label_sql} AS prediction, 1 - zeroifnull({label_sql}) AS doubt, zeroifnull({label_sql}) AS belief"
    return [
        SQLTransformer(statement=f"SELECT *, {columns_sql} FROM __THIS__"),
        VectorAssembler(inputCols=["doubt", "belief"], outputCol="probability"),
    ]


def _compute_auc(scores: DataFrame) -> DataFrame:
    """Compute ROC AUC as the fraction of (spam, non-spam) pairs ranked correctly, counting ties as half."""
    counts_by_score = scores.groupBy("score").agg(
        count_if("label").alias("spam"), count_if(~col("label")).alias("clean")
    )
    concordant_pairs = col("spam") * (col("clean_so_far") - col("clean") / 2)
    return with_running_totals(
        counts_by_score, ["score"], clean_so_far=col("clean")
    ).agg(
        coalesce(F.sum("spam") + F.sum("clean"), lit(0)).alias("test_pages"),
        try_divide(
            F.sum(concordant_pairs), F.sum("spam").cast("double") * F.sum("clean")
        ).alias("auc"),
    )
