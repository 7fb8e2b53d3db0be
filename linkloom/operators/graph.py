"""Build a clean graph from candidate links.

Link tables are skewed: one target can account for a third of the rows. Links are therefore deduplicated first
and joined only to materialized tables with one row per page. This lets adaptive query execution either
broadcast the pages, if they are small, or split the skewed link partitions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
)

from linkloom.operators.blocks import LinkBlocks
from linkloom.operators.extract import candidate_links
from linkloom.operators.ordering import assign_sequential_ids
from linkloom.operators.placement import choose_join_strategy
from linkloom.sources.scratch import materialize

PAGE_BYTES = 128


def distinct_pages(df: DataFrame) -> DataFrame:
    """Return a materialized table with one row per non-null ``title``."""
    return materialize(df.select("title").dropna().distinct())


def drop_self_links(links: DataFrame) -> DataFrame:
    """Drop self-links. Links with a null endpoint are also dropped."""
    return links.where(col("src") != col("dst"))


def distinct_links(links: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate links on ``(*by, src, dst)``, counting occurrences in ``mentions``."""
    return links.groupBy(*by, "src", "dst").agg(count("*").alias("mentions"))


def remove_red_links(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Keep the links whose target page exists."""
    return filter_existing_pages(links, "dst", pages)


def filter_existing_pages(df: DataFrame, column: str, pages: DataFrame) -> DataFrame:
    """Keep the rows whose ``column`` matches a page title."""
    return df.join(
        pages.select(col("title").alias(column)), column, "left_semi"
    ).select(df.columns)


def flag_existing_pages(
    df: DataFrame, column: str, pages: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` for whether ``column`` matches a title in ``pages``, which must be distinct."""
    page_lookup = pages.select(col("title").alias(column), lit(True).alias(flag_column))
    return df.join(page_lookup, column, "left").select(
        *df.columns, col(flag_column).isNotNull().alias(flag_column)
    )


def clean_links(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Return ``(src, dst, mentions)`` for the distinct links between existing pages, excluding self-links."""
    return remove_red_links(
        filter_existing_pages(distinct_links(drop_self_links(links)), "src", pages),
        pages,
    )


def keep_linkless_pages(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the edges plus a row with a null ``dst`` for each page with no outgoing edges."""
    sources = edges.select("src").distinct()
    dangling_pages = pages.select(col("title").alias("src")).join(
        sources, "src", "left_anti"
    )
    return edges.unionByName(dangling_pages, allowMissingColumns=True)


def adjacency_lists(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``links`` array of each page's sorted, distinct targets, empty if it has none."""
    adjacency = edges.groupBy(col("src").alias("title")).agg(
        sort_array(collect_set("dst")).alias("links")
    )
    return pages.join(adjacency, "title", "left").withColumn(
        "links", coalesce("links", array())
    )


def resolve_outlinks(outlinks: DataFrame) -> DataFrame:
    """Convert ``(title, targets)`` to ``(title, links)``, merging duplicate titles and dropping red links."""
    pages = distinct_pages(outlinks)
    return adjacency_lists(
        pages, remove_red_links(distinct_links(candidate_links(outlinks)), pages)
    )


def reverse_links(links: DataFrame) -> DataFrame:
    return links.withColumns({"src": col("dst"), "dst": col("src")})


def neighbour_pairs(links: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each linked pair once per ``by`` group, with ``src < dst`` and a flag for each link direction."""
    is_forward = col("src") < col("dst")
    return links.groupBy(
        *by, least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    ).agg(bool_or(is_forward).alias("forward"), bool_or(~is_forward).alias("backward"))


def symmetrize_pairs(
    pairs: DataFrame, *extra_columns: str, ends: tuple[str, str] = ("src", "dst")
) -> DataFrame:
    """Emit each pair of ``ends`` in both directions in a single pass, preserving ``extra_columns``."""
    src_column, dst_column = ends
    reversed_pair = struct(
        col(dst_column).alias(src_column), col(src_column).alias(dst_column)
    )
    return pairs.select(
        inline(array(struct(src_column, dst_column), reversed_pair)), *extra_columns
    )


@dataclass(frozen=True)
class LinkGraph:
    """A clean graph with integer page ids, materialized for iterative algorithms.

    Ids are cheaper to shuffle and compare than titles. They are assigned in UTF-8 title order, so they are
    deterministic across runs, and the minimum id in a set of pages belongs to the title that sorts first.

    Attributes:
        pages: ``(title, id)``, one row per page.
        links: ``(src, dst, mentions)``, one row per distinct link between two different page ids.
        size: the number of pages.
    """

    pages: DataFrame
    links: DataFrame
    size: int

    @classmethod
    def build(
        cls, titles: DataFrame, candidates: DataFrame, by: Sequence[str] = ()
    ) -> "LinkGraph":
        """Build a graph by cleaning ``candidates`` against ``titles``. Each ``by`` group is a separate subgraph."""
        pages, page_count = assign_sequential_ids(
            titles.select(*by, "title").dropna().distinct()
        )
        links = distinct_links(drop_self_links(candidates), by)
        for endpoint in ("src", "dst"):
            id_lookup = pages.withColumnsRenamed(
                {"title": endpoint, "id": f"{endpoint}_id"}
            )
            links = links.join(
                choose_join_strategy(page_count, PAGE_BYTES)(id_lookup), [*by, endpoint]
            )
        return cls(
            pages,
            materialize(links.selectExpr("src_id AS src", "dst_id AS dst", "mentions")),
            page_count,
        )

    @classmethod
    def from_outlinks(cls, outlinks: DataFrame, by: Sequence[str] = ()) -> "LinkGraph":
        """Build a graph from ``(title, targets)`` rows."""
        return cls.build(outlinks, candidate_links(outlinks, *by), by)

    def forward_blocks(self, weight: str | None = None) -> LinkBlocks:
        return LinkBlocks.from_links(self.links, weight, longest=self.size)

    def backward_blocks(self) -> LinkBlocks:
        return LinkBlocks.from_links(reverse_links(self.links), longest=self.size)

    def neighbour_blocks(self) -> LinkBlocks:
        """Return adjacency blocks for the undirected graph."""
        return LinkBlocks.from_links(
            symmetrize_pairs(neighbour_pairs(self.links)), longest=self.size
        )

    def with_titles(self, df: DataFrame, **id_columns: str) -> DataFrame:
        """Map ids to titles: ``with_titles(df, title="id")`` replaces column ``id`` with ``title``."""
        for title_column, id_column in id_columns.items():
            titles = self.pages.select(
                col("id").alias(id_column), col("title").alias("_title")
            )
            projection = (
                col("_title").alias(title_column) if column == id_column else column
                for column in df.columns
            )
            df = df.join(titles, id_column, "left").select(*projection)
        return df
