"""Jobs that convert dumps, records and link tables into stored graphs."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, substring_index, when

from linkloom.functions.markup import extract_title
from linkloom.operators import extract, graph
from linkloom.operators.adjacency import group_edge_list
from linkloom.sources import dump, lines
from linkloom.sources.folders import (
    fail_if_exists,
    fail_if_complete,
    move_to_backup,
    write_lines,
    write_table,
)
from linkloom.sources.quarantine import quarantine
from linkloom.sources.scratch import materialize

GRAPH = "graph"
GRAPH_TABLE = "graph_table"
EDGES = "edges"
VERTICES = "vertices"
PAGES = "pages"
DROPPED = "dropped"

TitlePredicate = Callable[[Column], Column]

log = logging.getLogger(__name__)


def build_link_graph(
    spark: SparkSession, dump_dir: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Convert XML dump files into ``<output_dir>/graph``, one adjacency line per page.

    Self-links, duplicate links and links to missing pages are dropped. Records without a title are
    quarantined, or fail the job if ``strict``. The text format cannot represent every title, so the graph is also
    stored losslessly as the Parquet table ``graph_table`` of ``(title, links)``, which is returned.
    """
    graph_dir = f"{output_dir}/{GRAPH}"
    table_dir = f"{output_dir}/{GRAPH_TABLE}"
    fail_if_complete(spark, graph_dir)
    records = dump.parse_records(
        spark, dump_dir, partial(_outlinks_or_xml, is_unfit=isnull)
    )
    outlinks = _quarantine_invalid_records(
        records, isnull, output_dir, "records without a title", strict
    )
    move_to_backup(spark, table_dir)
    adjacency = write_table(graph.resolve_outlinks(outlinks), table_dir)
    write_lines(lines.format_adjacency(adjacency), graph_dir)
    return adjacency


def extract_edge_list(
    records: DataFrame, output_dir: str, strict: bool = False
) -> DataFrame:
    """Write the cleaned links of page records to ``<output_dir>/edges``, with a marker line per page.

    Records whose title is missing or equals the marker are quarantined. Returns ``(src, dst)`` as
    read back from the directory.
    """

    def is_invalid_title(title: Column) -> Column:
        return title.isNull() | (title == lines.PAGE_MARKER)

    fail_if_complete(records.sparkSession, f"{output_dir}/{EDGES}")
    parsed = materialize(
        records.withColumns(_outlinks_or_xml(col("page_xml"), is_invalid_title))
    )
    return _write_edge_list(parsed, is_invalid_title, output_dir, strict)


def dump_to_edge_list(
    spark: SparkSession, dump_dir: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Like ``extract_edge_list`` for XML dumps. Quarantines records whose title the text format cannot represent."""
    fail_if_complete(spark, f"{output_dir}/{EDGES}")
    parsed = dump.parse_records(
        spark, dump_dir, partial(_outlinks_or_xml, is_unfit=lines.is_unfit_title)
    )
    return _write_edge_list(parsed, lines.is_unfit_title, output_dir, strict)


def edge_list_to_adjacency(
    spark: SparkSession, edges_dir: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Group an edge list into ``<output_dir>/graph``, without cleaning it.

    Malformed lines are quarantined. Returns ``(title, links)`` as read back from the directory.
    """
    graph_dir = f"{output_dir}/{GRAPH}"
    fail_if_complete(spark, graph_dir)
    edge_lines = lines.read_lines(spark, edges_dir)
    quarantine(
        edge_lines, ~lines.is_edge_line(), output_dir, "malformed edge lines", strict
    )
    write_lines(
        lines.format_adjacency(group_edge_list(lines.parse_edge_list(edge_lines))),
        graph_dir,
    )
    return lines.parse_adjacency(lines.read_lines(spark, graph_dir))


def load_page_table(
    records: DataFrame, output_dir: str, strict: bool = False
) -> DataFrame:
    """Write titles and markup to the table ``<output_dir>/pages`` and return it.

    Records without a title are quarantined with their XML.
    """
    pages_dir = f"{output_dir}/{PAGES}"
    fail_if_complete(records.sparkSession, pages_dir)
    quarantine(
        records,
        extract_title(col("page_xml")).isNull(),
        output_dir,
        "records without a title",
        strict,
    )
    return write_table(extract.page_text(records), pages_dir)


def clean_link_table(
    titles: DataFrame, links: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write and return the tables ``vertices`` and ``edges``.

    A third table, ``dropped``, counts the rows of ``links`` that produced no edge, by the first matching reason.
    """
    vertices_dir, edges_dir, dropped_dir = (
        f"{output_dir}/{name}" for name in (VERTICES, EDGES, DROPPED)
    )
    fail_if_exists(titles.sparkSession, vertices_dir, edges_dir, dropped_dir)
    vertices = write_table(titles.select("title").dropna().distinct(), vertices_dir)
    pairs = graph.flag_existing_pages(
        graph.distinct_links(links), "src", vertices, "src_is_page"
    )
    drop_reason = (
        when(col("src").isNull() | col("dst").isNull(), "null_end")
        .when(col("src") == col("dst"), "self_link")
        .when(~col("src_is_page"), "unknown_source")
        .when(~col("dst_is_page"), "red_link")
    )
    classified = materialize(
        graph.flag_existing_pages(pairs, "dst", vertices, "dst_is_page").select(
            "src", "dst", "mentions", drop_reason.alias("flaw")
        )
    )
    is_edge = col("flaw").isNull()
    edges = write_table(classified.where(is_edge).drop("flaw"), edges_dir)
    dropped = classified.groupBy(
        coalesce("flaw", lit("repeated_link")).alias("reason")
    ).agg(F.sum(col("mentions") - is_edge.cast("int")).alias("rows"))
    write_table(dropped, dropped_dir)
    log.info("counted the dropped link rows by reason in %s", dropped_dir)
    return vertices, edges


def _outlinks_or_xml(xml: Column, is_unfit: TitlePredicate) -> dict[str, Column]:
    """Return a record's ``title`` and ``targets`` columns, keeping ``page_xml`` only if it will be quarantined."""
    return extract.outlink_columns(xml) | {
        "page_xml": when(is_unfit(extract_title(xml)), xml)
    }


def _quarantine_invalid_records(
    parsed: DataFrame,
    is_unfit: TitlePredicate,
    output_dir: str,
    description: str,
    strict: bool,
) -> DataFrame:
    is_invalid = is_unfit(col("title"))
    quarantine(parsed.drop("targets"), is_invalid, output_dir, description, strict)
    return parsed.where(~is_invalid)


def _write_edge_list(
    parsed: DataFrame, is_unfit: TitlePredicate, output_dir: str, strict: bool
) -> DataFrame:
    outlinks = _quarantine_invalid_records(
        parsed, is_unfit, output_dir, "records without a usable title", strict
    )
    pages = graph.distinct_pages(outlinks)
    edges_dir = f"{output_dir}/{EDGES}"
    edges = graph.remove_red_links(extract.candidate_links(outlinks).distinct(), pages)
    write_lines(lines.format_edge_list(pages, edges), edges_dir)
    return lines.read_lines(parsed.sparkSession, edges_dir).select(
        substring_index(lines.LINE_COLUMN, lines.TAB, 1).alias("src"),
        substring_index(lines.LINE_COLUMN, lines.TAB, -1).alias("dst"),
    )
