"""Streams that incrementally maintain the link graph and its derived tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    sort_array,
    when,
)

from linkloom.functions import markup
from linkloom.operators import graph, rank, report
from linkloom.operators.extract import candidate_links
from linkloom.operators.ordering import assign_sequential_ids
from linkloom.plans.stored_graph import PAGE_SCHEMA, StoredGraph, latest_unapplied_edits
from linkloom.sources.quarantine import QUARANTINE
from linkloom.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from linkloom.sources.tables import SCHEMAS
from linkloom.sources.versioned import VersionedTable
from linkloom.streaming.feed import Feed, TableStream, read_edits


class DumpToGraph(TableStream):
    """Builds the edge table from a stream of page records. Red links are buffered until their target page arrives."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.pages = self.table("pages", "title string", "title")
        self.waiting = self.table(
            "waiting", "src string, dst string, mentions bigint", "src", "dst"
        )
        self.edges = self.table(
            "edges", "src string, dst string, mentions bigint", "src", "dst"
        )
        self.quarantine = self.table(QUARANTINE, SCHEMAS["page_records"])

    def read(self, feed: Feed) -> DataFrame:
        xml = col("page_xml")
        return (
            feed.read(self.spark, SCHEMAS["page_records"])
            .withColumns(
                {
                    "title": markup.extract_title(xml),
                    "targets": markup.targets(markup.extract_markup(xml)),
                }
            )
            .withColumn("page_xml", when(col("title").isNull(), xml))
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        self.quarantine.commit(version, batch.where(col("title").isNull()))
        valid_records = batch.where(col("title").isNotNull())
        titles = valid_records.select("title").distinct()
        new_pages = materialize(
            titles.join(self.pages.lookup(titles, before=version), "title", "left_anti")
        )
        self.pages.commit(version, new_pages)

        links = graph.distinct_links(
            graph.drop_self_links(candidate_links(valid_records))
        )
        existing_targets = materialize(
            self.pages.lookup(valid_records.select(explode("targets").alias("title")))
        )
        links = materialize(
            graph.flag_existing_pages(links, "dst", existing_targets, "works")
        )
        newly_resolved = materialize(
            self.waiting.lookup(new_pages.toDF("dst"), before=version)
        )

        def accumulate_mentions(
            table: VersionedTable, new_links: DataFrame
        ) -> DataFrame:
            combined = new_links.unionByName(
                table.lookup(new_links.select("src", "dst"), before=version)
            )
            return combined.groupBy("src", "dst").agg(
                F.sum("mentions").alias("mentions")
            )

        valid_links, red_links = (
            links.where(col("works") == exists).drop("works")
            for exists in (True, False)
        )
        self.edges.commit(
            version,
            accumulate_mentions(self.edges, valid_links.unionByName(newly_resolved)),
        )
        self.waiting.commit(
            version,
            accumulate_mentions(self.waiting, red_links),
            removed=newly_resolved,
        )

    def result(self) -> DataFrame:
        return self.edges.read()


class BacklinkCounts(TableStream):
    """Maintains each link target's backlink count and whether the target exists as a page.

    Each batch decrements the old targets of the edited pages and increments their new ones, so only changed
    counts are written. Call ``seed`` first to start from existing pages and links.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.pages = self.table("pages", PAGE_SCHEMA, "title")
        self.seed_links = self.table("seed_links", "title string, target string")
        self.counts = self.table(
            "counts", "target string, linking_pages bigint, is_page boolean", "target"
        )

    def seed(self, titles: DataFrame, links: DataFrame) -> None:
        """Write the initial state if absent. Links are stored one per row, as their number per page is unbounded."""
        defaults = {
            "targets": lit(None),
            "deleted": lit(False),
            "edited_at": lit(None),
            "edit_id": lit(None),
        }
        self.pages.replace(
            0, titles.select("title").dropna().distinct().withColumns(defaults)
        )
        pages = self.pages.read()
        seed_links = graph.filter_existing_pages(
            graph.drop_self_links(links.select("src", "dst")).distinct(), "src", pages
        )
        self.seed_links.replace(0, seed_links.toDF("title", "target"))
        counts = (
            self.seed_links.read()
            .groupBy("target")
            .agg(count("*").alias("linking_pages"))
        )
        self.counts.replace(
            0,
            graph.flag_existing_pages(
                counts.where(col("target") != ""), "target", pages, "is_page"
            ),
        )

    def read(self, feed: Feed) -> DataFrame:
        return read_edits(self.spark, feed)

    def apply(self, batch: DataFrame, version: int) -> None:
        latest_edits = materialize(
            latest_unapplied_edits(batch, self.pages, before=version)
        )
        self.pages.commit(version, latest_edits)

        first_edit_titles = latest_edits.where(col("old.edit_id").isNull()).select(
            "title"
        )
        deltas = materialize(
            latest_edits.select(
                explode("targets").alias("target"), lit(1).alias("shift")
            )
            .union(latest_edits.select(explode("old.targets"), lit(-1)))
            .union(self.seed_links.lookup(first_edit_titles).select("target", lit(-1)))
            .union(latest_edits.select("title", lit(0)))
            .where(col("target") != "")
            .groupBy("target")
            .agg(F.sum("shift").alias("shift"))
        )
        previous_counts = self.counts.lookup(
            deltas.select("target"), before=version
        ).toDF("target", "held", "was_page")
        existing_pages = self.pages.lookup(deltas.selectExpr("target AS title")).where(
            ~col("deleted")
        )
        updated_counts = materialize(
            graph.flag_existing_pages(
                deltas.join(previous_counts, "target", "left"),
                "target",
                existing_pages,
                "is_page",
            )
            .where((col("shift") != 0) | (col("is_page") != col("was_page")))
            .withColumn("linking_pages", coalesce("held", lit(0)) + col("shift"))
        )
        has_backlinks = col("linking_pages") > 0
        self.counts.commit(
            version,
            updated_counts.where(has_backlinks),
            removed=updated_counts.where(~has_backlinks),
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class RankRefresh(TableStream):
    """Merges each batch of edits into a stored graph, recomputes PageRank, and publishes the full report.

    Title IDs and each page's ID-encoded links persist across batches, so a batch looks up only the titles
    referenced by the pages it changes. Ranking is skipped for a batch that changes no link or page. Call ``seed``
    first to start from the pages of a dump.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.graph = StoredGraph(spark, f"{output_dir}/graph")
        self.pages = self.graph.table
        self.ids = self.table("ids", "title string, id bigint", "title")
        self.numbered = self.table(
            "numbered", "title string, id bigint, targets array<bigint>", "title"
        )
        self.report = self.table("report", "position bigint, title string, rank double")

    def seed(self, records: DataFrame) -> None:
        self.graph.load_dump(records)
        if not self.numbered.has(0):
            self._number(self.pages.read(), 0)

    def read(self, feed: Feed) -> DataFrame:
        return read_edits(self.spark, feed)

    def apply(self, batch: DataFrame, version: int) -> None:
        same_links = sort_array("targets").eqNullSafe(sort_array("old.targets"))
        changes_graph = ~(same_links & col("deleted").eqNullSafe(col("old.deleted")))
        latest_edits, metrics = materialize_with_metrics(
            latest_unapplied_edits(batch, self.pages, version),
            altering=count_if(changes_graph),
        )
        self.pages.commit(version, latest_edits)
        if metrics["altering"]:
            self._number(latest_edits.where(changes_graph), version)
            self._publish(version)

    def run(self, feed: Feed) -> DataFrame:
        """Process the feed and return the report. If nothing has changed yet, rank the seeded graph."""
        self.start(feed).awaitTermination()
        if self.report.latest_version() is None:
            self._publish(0)
        return self.result()

    def result(self) -> DataFrame:
        return self.report.read()

    def _number(self, pages: DataFrame, version: int) -> None:
        """Assign IDs to new titles in the changed ``pages``, including red-link targets, and store links by ID."""
        active_pages = pages.where(~col("deleted"))
        titles = active_pages.select(
            col("title").alias("page"),
            posexplode(array_prepend("targets", col("title"))),
        )
        titles = titles.toDF("page", "place", "title")
        existing_ids = materialize(
            self.ids.lookup(titles.select("title"), before=version)
        )
        new_titles = (
            titles.select("title").distinct().join(existing_ids, "title", "left_anti")
        )
        max_id = self.ids.read(before=version).agg(F.max("id")).first()[0] or 0
        new_titles = assign_sequential_ids(new_titles)[0].withColumn(
            "id", col("id") + max_id + 1
        )
        self.ids.commit(version, new_titles)
        is_page_title = col("place") == 0
        encoded_pages = (
            titles.join(existing_ids.unionByName(new_titles), "title")
            .groupBy(col("page").alias("title"))
            .agg(
                F.max(when(is_page_title, col("id"))),
                collect_list(when(~is_page_title, col("id"))),
            )
        )
        self.numbered.commit(
            version,
            encoded_pages.toDF(*self.numbered.columns),
            removed=pages.where("deleted"),
        )

    def _publish(self, version: int) -> None:
        if self.report.has(version):
            return
        pages, page_count = materialize_with_count(self.numbered.read())
        links = pages.selectExpr("id AS src", "explode(targets) AS dst")
        valid_links = links.join(pages.selectExpr("id AS dst"), "dst", "left_semi")
        ranks = rank.pagerank(
            graph.LinkGraph(pages.drop("targets"), valid_links, page_count)
        ).select("title", "rank")
        self.report.replace(version, report.rank_report(ranks, page_count))
