"""Rank history: the important pages in each month-end snapshot of the graph."""

from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    zeroifnull,
)

from linkloom.functions.times import utc_month
from linkloom.operators import graph, rank
from linkloom.operators.edits import last_edits, parse_edits
from linkloom.operators.extract import candidate_links, page_outlinks
from linkloom.operators.ordering import assign_sequential_ids
from linkloom.operators.placement import choose_join_strategy
from linkloom.operators.report import is_important
from linkloom.sources.folders import list_visible_entries
from linkloom.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    scratch_scope,
)
from linkloom.sources.versioned import VersionedTable

REPORT_SCHEMA = "month_start date, title string, rank double, n bigint"
MONTHS_PER_RUN = 6


def monthly_rank_history(
    records: DataFrame,
    feed: DataFrame,
    table_dir: str,
    months: Collection[date] | None = None,
) -> DataFrame:
    """Report the important pages of the graph at the end of each UTC month, and return all stored reports.

    ``months`` are month start dates and default to every month with an edit. Each month has its own
    directory in ``table_dir``, so rerunning a month overwrites only that month. Months are batched so that
    several are ranked in one run.
    """
    spark = records.sparkSession
    edits, metrics = materialize_with_metrics(
        last_edits(
            parse_edits(feed).withColumn("month", utc_month(col("edited_at"))), "month"
        ),
        months=collect_set("month"),
    )
    months = sorted(set(metrics["months"] if months is None else months))
    for start in range(0, len(months), MONTHS_PER_RUN):
        month_batch = months[start : start + MONTHS_PER_RUN]
        with scratch_scope(spark):
            reports = materialize(
                _monthly_reports(page_outlinks(records), edits, month_batch)
            )
            for month in month_batch:
                table = _month_table(spark, table_dir, month.isoformat())
                table.replace(
                    table.next_version(), reports.where(col("month_start") == month)
                )
    return read_rank_history(spark, table_dir)


def read_rank_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the latest report of every month in ``table_dir`` as ``(month_start, title, rank, n)``."""
    reports = [
        _month_table(spark, table_dir, month).read()
        for month in list_visible_entries(spark, table_dir)
    ]
    return (
        reduce(DataFrame.union, reports)
        if reports
        else spark.createDataFrame([], REPORT_SCHEMA)
    )


def _month_table(spark: SparkSession, table_dir: str, month: str) -> VersionedTable:
    return VersionedTable(spark, f"{table_dir}/{month}", REPORT_SCHEMA)


def _monthly_graphs(
    outlinks: DataFrame, edits: DataFrame, months: list[date]
) -> graph.LinkGraph:
    """Build the disjoint union of the graphs of all ``months``, over pages ``(month_start, title, id)``.

    Most pages do not change, so each page version is resolved to numeric ids once, with a bitmask ``stands`` of the
    months in which it is current. Only the id-encoded links are replicated for each month.
    """
    exploded_months = posexplode(lit(months)).alias("place", "month_start")
    month_bit = expr("shiftleft(1L, place)")
    month_mask = col("stands")
    edits_to_date = edits.select("*", exploded_months).where(
        col("month") <= col("month_start")
    )
    edited = materialize(
        last_edits(edits_to_date, "month_start").select(
            "title", "targets", "deleted", month_bit.alias("stands")
        )
    )
    replaced = edited.groupBy("title").agg(bit_or(month_mask).alias("replaced"))
    unedited_mask = lit(2 ** len(months) - 1) - zeroifnull("replaced")
    baseline = outlinks.join(replaced, "title", "left").select(
        "title", "targets", unedited_mask.alias("stands")
    )
    versions = materialize(
        baseline.where(month_mask != 0).unionByName(
            edited.where(~col("deleted")).drop("deleted")
        )
    )

    titles, num_titles = assign_sequential_ids(
        versions.dropna(subset="title")
        .groupBy("title")
        .agg(bit_or(month_mask).alias("lives"))
    )
    join_hint = choose_join_strategy(num_titles, graph.PAGE_BYTES)
    versions_with_ids = versions.join(join_hint(titles.select("title", "id")), "title")
    encoded_links = (
        graph.drop_self_links(candidate_links(versions_with_ids, "id", "stands"))
        .join(join_hint(titles.toDF("dst", "lives", "dst_id")), "dst")
        .groupBy("id", "dst_id")
        .agg(
            array(
                *(
                    count_if(expr(f"getbit(stands & lives, {i}) = 1"))
                    for i in range(len(months))
                )
            )
        )
        .toDF("src", "dst", "by_month")
    )

    def offset_id_by_month(id_col: str) -> Column:
        return (col("place").cast("long") * num_titles + col(id_col)).alias(id_col)

    links = encoded_links.select(
        "*", posexplode("by_month").alias("place", "mentions")
    ).where(col("mentions") > 0)
    active_pages = titles.select("*", exploded_months).where(
        col("lives").bitwiseAND(month_bit) != 0
    )
    pages, num_pages = materialize_with_count(
        active_pages.select("month_start", "title", offset_id_by_month("id"))
    )
    return graph.LinkGraph(
        pages,
        materialize(
            links.select(
                offset_id_by_month("src"), offset_id_by_month("dst"), "mentions"
            )
        ),
        num_pages,
    )


def _monthly_reports(
    outlinks: DataFrame, edits: DataFrame, months: list[date]
) -> DataFrame:
    graphs = _monthly_graphs(outlinks, edits, months)
    page_counts = materialize(
        graphs.pages.groupBy("month_start").agg(count("*").alias("n"))
    )
    important = (
        rank.pagerank(graphs)
        .where(is_important(col("scaled_rank")))
        .join(page_counts, "month_start")
    )
    return important.select(
        "month_start", "title", (col("scaled_rank") / col("n")).alias("rank"), "n"
    )
