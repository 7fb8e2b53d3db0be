import pytest
from pyspark.sql.functions import col, concat, count_if, lit, substring, when

from linkloom.operators import sketches
from linkloom.sources.folders import write_table
from tests.builders import read_folder_contents, rows


def with_prefix(prefix: str, column="id"):
    return concat(lit(prefix), column)


def test_stored_in_link_sketches_merge_with_later_batch(spark, tmp_path):
    first, second = (
        sketches.in_link_sketches(
            spark.range(start, end).select(
                with_prefix("P").alias("src"), lit("Hub").alias("dst")
            )
        )
        for start, end in ((0, 150_000), (100_000, 200_000))
    )
    merged = sketches.merge_in_link_sketches(
        write_table(first, str(tmp_path / "sketches")), second
    )
    assert rows(sketches.estimate_in_degrees(merged)) == [
        ("Hub", 250_000, pytest.approx(200_000, rel=0.04))
    ]
    assert len(merged.first()["sketch"]) < 8300


def test_top_targets_finds_heavy_hitters_among_rare_targets(spark):
    row_id = col("id")
    dst = (
        when(row_id % 3 == 0, "Hub")
        .when(row_id % 1500 < 5, "")
        .when(row_id % 1500 == 5, "Rare")
    )
    links = spark.range(300_000, numPartitions=7).select(
        dst.otherwise(with_prefix("P")).alias("dst")
    )
    assert rows(sketches.top_targets(links)) == [("", 600), ("Hub", 100_000)]


def test_title_bloom_filter_is_compact_and_works_after_reload(spark, tmp_path):
    page_count = 100_000
    write_table(
        sketches.build_title_bloom_filter(
            spark.range(page_count).select(with_prefix("P").alias("title"))
        ),
        str(tmp_path / "filter"),
    )
    assert sum(map(len, read_folder_contents(tmp_path).values())) <= 4 * page_count

    links = spark.range(2 * page_count).select(with_prefix("P").alias("dst"))
    candidates = sketches.prefilter_targets(
        links, spark.read.parquet(str(tmp_path / "filter"))
    )
    is_page = substring("target", 2, 9).cast("long") < page_count
    true_positives, false_positives = candidates.agg(
        count_if(is_page), count_if(~is_page)
    ).first()
    assert true_positives == page_count and false_positives <= 0.003 * page_count
