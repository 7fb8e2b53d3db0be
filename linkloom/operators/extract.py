"""Extract pages, mentions and candidate links from page records. All transformations are narrow (no shuffles)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode_outer, posexplode, when

from linkloom.functions import markup


def parse_records(records: DataFrame) -> DataFrame:
    """Replace ``page_xml`` with ``title`` and ``markup``; both are null if the record has no title."""
    xml = col("page_xml")
    with_title = records.withColumn("title", markup.extract_title(xml))
    text = when(col("title").isNotNull(), markup.extract_markup(xml))
    return with_title.withColumn("markup", text).drop("page_xml")


def page_text(records: DataFrame) -> DataFrame:
    """Return the ``title`` and ``markup`` of every record that has a title."""
    return parse_records(records).where(col("title").isNotNull())


def page_titles(records: DataFrame) -> DataFrame:
    """Return the ``title`` of every record that has one."""
    return page_text(records).drop("markup")


def link_mentions(pages: DataFrame) -> DataFrame:
    """Return one row per ``[[...]]`` mention, with ``src``, ``raw`` and ``mention_no`` (1-based within each page)."""
    return (
        pages.select(
            "*", posexplode(markup.mentions(col("markup"))).alias("mention_no", "raw")
        )
        .withColumn("mention_no", col("mention_no") + 1)
        .withColumnRenamed("title", "src")
        .drop("markup")
    )


def link_targets(mentions: DataFrame) -> DataFrame:
    """Return ``(src, dst)`` for every non-empty mention."""
    return mentions.where(col("raw") != "").select(
        "src", markup.mention_target(col("raw")).alias("dst")
    )


def outlink_columns(xml: Column) -> dict[str, Column]:
    """Return column expressions for a record's ``title`` and ``targets``, the only fields the graph needs."""
    title = markup.extract_title(xml)
    return {
        "title": title,
        "targets": markup.extract_link_targets(markup.extract_markup(xml), title),
    }


def page_outlinks(records: DataFrame) -> DataFrame:
    """Return ``(title, targets)`` for every record that has a title."""
    outlinks = records.withColumns(outlink_columns(col("page_xml"))).drop("page_xml")
    return outlinks.where(col("title").isNotNull())


def candidate_links(outlinks: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode ``(title, targets)`` into ``(src, dst)`` rows, retaining ``extra_cols``."""
    # With a plain explode, Spark first filters out empty arrays, which parses the markup a second time.
    links = outlinks.select(
        *extra_cols, col("title").alias("src"), explode_outer("targets").alias("dst")
    )
    return links.where(col("dst").isNotNull())
