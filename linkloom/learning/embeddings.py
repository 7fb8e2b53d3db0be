"""Low-dimensional page embeddings in which linked pages have similar vectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    explode,
    expr,
    inline,
    lit,
    sqrt,
    struct,
    transform,
)

from linkloom.operators.graph import LinkGraph
from linkloom.operators.placement import choose_join_strategy, tasks_for
from linkloom.sources.scratch import materialize

SUMS_PER_TASK = 2**24


def compute_page_embeddings(
    graph: LinkGraph, dimensions: int = 32, steps: int = 3, seed: int = 0
) -> DataFrame:
    """Return ``(title, vector)`` with an L2-normalised embedding for every page with an inbound or outbound link.

    Vectors are initialised randomly, then repeatedly replaced by the weighted sum of their neighbours' vectors,
    with hubs down-weighted (FastRP; Chen et al., 2019). The embedding is the sum of the last two iterations:
    two linked pages swap vectors on each iteration, so only the sum makes them similar.

    Pages are partitioned by id, and each vector is shuffled once to every partition containing a neighbour of its
    page. The initial vectors are hashed from the titles, so the first iteration shuffles titles instead of vectors.
    """
    if steps < 1:
        raise ValueError("at least one step is needed")
    dim_cols = [f"x{dim}" for dim in range(dimensions)]
    weighted_sums = [expr(f"sum({dim} * weight) AS {dim}") for dim in dim_cols]

    def l2_normalise(df: DataFrame) -> DataFrame:
        passthrough_cols = [name for name in df.columns if name not in dim_cols]
        with_norm = df.withColumn(
            "length", expr(f"sqrt({' + '.join(f'{dim} * {dim}' for dim in dim_cols)})")
        )
        return with_norm.selectExpr(
            *passthrough_cols, *(f"{dim} / length AS {dim}" for dim in dim_cols)
        )

    def init_random_vectors(df: DataFrame) -> DataFrame:
        random_exprs = (
            f"CAST(xxhash64({seed}, '{dim}', title) AS DOUBLE) AS {dim}"
            for dim in dim_cols
        )
        return l2_normalise(df.selectExpr("*", *random_exprs).drop("title"))

    num_partitions = tasks_for(graph.pages, graph.size * dimensions, SUMS_PER_TASK)
    blocks = graph.neighbour_blocks()
    targets_by_partition = transform(
        array_distinct(
            transform("targets", lambda target: (target % num_partitions).cast("int"))
        ),
        lambda partition: struct(
            partition,
            F.filter("targets", lambda target: target % num_partitions == partition),
        ),
    )

    def send_messages(df: DataFrame) -> DataFrame:
        payload_cols = [name for name in df.columns if name != "id"]
        joined = blocks.attach(
            df, placed=choose_join_strategy(graph.size, 8 * dimensions)
        )
        messages = joined.select(
            inline(targets_by_partition).alias("group", "targets"),
            "share",
            *payload_cols,
        )
        return messages.repartitionById(num_partitions, "group")

    def aggregate_messages(messages: DataFrame) -> DataFrame:
        contributions = messages.select(
            "group",
            explode("targets").alias("id"),
            sqrt("share").alias("weight"),
            *dim_cols,
        )
        return materialize(
            l2_normalise(
                contributions.groupBy("group", "id").agg(*weighted_sums).drop("group")
            )
        )

    titles = graph.pages.select("id", "title")
    prev_vectors = init_random_vectors(titles.join(blocks.rows, "id", "left_semi"))
    vectors = aggregate_messages(init_random_vectors(send_messages(titles)))
    for _ in range(steps - 1):
        prev_vectors = vectors
        vectors = aggregate_messages(send_messages(vectors))
    combined = (
        prev_vectors.union(vectors)
        .withColumn("weight", lit(1.0))
        .repartition(num_partitions, "id")
    )
    embeddings = l2_normalise(combined.groupBy("id").agg(*weighted_sums))
    return graph.with_titles(
        embeddings.select("id", array(*dim_cols).alias("vector")), title="id"
    )
