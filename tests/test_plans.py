"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linkloom.operators import extract, graph, rank, sketches
from linkloom.operators.ordering import top_rows, with_position
from linkloom.operators.placement import choose_join_strategy
from linkloom.queries import inputs, ranking
from linkloom.sources.dump import scan_records
from linkloom.sources.scratch import materialize
from linkloom.sources.tables import read_table
from linkloom.streaming.alerts import detect_damaging_edits
from tests.builders import write_files


def get_executed_plan(df: DataFrame, capsys) -> str:
    df.toArrow()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.fixture
def skewed(scattered):
    """Return a session with AQE skew thresholds low enough that a few thousand rows make a hot key."""
    scattered.conf.set("spark.sql.shuffle.partitions", 40)
    scattered.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    scattered.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    scattered.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return scattered


def test_clean_links_uses_skew_join_for_hub(skewed, capsys):
    titles = skewed.range(30_000).selectExpr("string(id) AS title")
    links = skewed.range(30_000).selectExpr(
        "string(id) AS src", "explode(array('0', string(id + 1))) AS dst"
    )
    plan = get_executed_plan(
        graph.clean_links(links, graph.distinct_pages(titles)), capsys
    )
    assert re.search(r"(SortMerge|ShuffledHash)Join\(skew=true\) \[dst", plan)


def test_pagerank_uses_one_shuffle_per_step_and_shuffles_links_once(
    scattered, wikis, capsys
):
    plan = get_executed_plan(
        rank.pagerank(inputs.link_graph(scattered, wikis["odd"])), capsys
    )
    assert len(re.findall(r"- Exchange ", plan)) == rank.STEPS + len(
        ["blocks", "pages"]
    )
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan)


def test_parsing_uses_no_shuffle_or_python_udf(spark, wikis, capsys):
    outlinks = extract.page_outlinks(read_table(spark, wikis["odd"], "page_records"))
    plan = get_executed_plan(extract.candidate_links(outlinks), capsys)
    assert plan.count("regexp_extract_all") == 1
    assert not re.search("Exchange|Python", plan)


def test_top_rows_applies_group_limit_before_shuffle(scattered, capsys):
    top_df = top_rows(
        scattered.range(100).withColumn("key", col("id") % 2), 3, ["id"], by=["key"]
    )
    assert re.search(
        r"Exchange.*WindowGroupLimit.*Partial",
        get_executed_plan(top_df, capsys),
        re.DOTALL,
    )


def test_join_strategy_depends_on_row_count(spark, capsys):
    def get_join_plan(row_count: int) -> str:
        return get_executed_plan(
            spark.range(9).join(choose_join_strategy(row_count)(spark.range(9)), "id"),
            capsys,
        )

    assert "BroadcastHashJoin" in get_join_plan(1000)
    assert "ShuffledHashJoin" in get_join_plan(10**6)
    assert "SortMergeJoin" in get_join_plan(10**9)


def test_rank_threshold_does_not_scan_links(spark, wikis, capsys):
    assert "links" not in get_executed_plan(
        ranking.rank_threshold(spark, wikis["odd"]), capsys
    )


def test_alerts_use_skew_join_for_heavily_edited_page(skewed, capsys):
    edit_columns = [
        "id AS edit_id",
        "timestamp_seconds(id) AS edited_at",
        "true AS deleted",
        "false AS has_markup",
    ]
    edits = skewed.range(30_000).selectExpr(
        *edit_columns, "string(id % 2 * id) AS title", "array('A') AS targets"
    )
    watched = skewed.range(30_000).selectExpr(
        "string(id) AS title", "array('A') AS saved"
    )
    plan = get_executed_plan(
        detect_damaging_edits(materialize(edits), materialize(watched)), capsys
    )
    assert re.search(r"Join\(skew=true\) \[title", plan)


def test_bloom_filter_drops_red_links_before_single_shuffle(scattered, capsys):
    bloom_filter = materialize(
        sketches.build_title_bloom_filter(
            scattered.range(100).selectExpr("string(id) AS title")
        )
    )
    plan = get_executed_plan(
        sketches.prefilter_targets(
            scattered.range(900).selectExpr("string(id) AS dst"), bloom_filter
        ),
        capsys,
    )
    assert re.findall(r" (Exchange|BroadcastHashJoin) ", plan) == [
        "Exchange",
        "BroadcastHashJoin",
    ]


def test_with_position_joins_offsets_instead_of_inlining_them(scattered, capsys):
    assert re.search(
        r"Join.*\[_slice",
        get_executed_plan(with_position(scattered.range(50), ["id"]), capsys),
    )


def test_scan_records_reads_dump_files_directly(spark, tmp_path, capsys):
    plan = get_executed_plan(
        scan_records(
            spark, write_files(tmp_path / "dump", a="<page>a</page><page>cut")
        ),
        capsys,
    )
    assert plan.count("FileScan text") == 1
    assert not re.search("FileScan parquet .*xml", plan)
