r"""Parsers and formatters for the tab-separated text formats.

=========  =================================================================
edge list  ``source<TAB>target`` for a link, ``title<TAB>@@`` for a page
adjacency  ``title<TAB>link<TAB>link...``; a page without links keeps its tab
state      ``title<TAB>rank<TAB>link<TAB>link...``
report     ``title<TAB>rank``
=========  =================================================================

Parsers drop trailing empty fields. To round-trip losslessly, the state format encodes an empty last
link as ``\E`` and a null link as ``\N``; a link that looks like either is escaped with an extra backslash.

Lines are represented as a DataFrame with the single column ``line_text``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    raise_error,
    regexp_replace,
    size,
    split,
    transform,
    when,
)

# The field delimiter for all formats, and the sentinel target that marks a page in an edge list.
TAB = "\t"
PAGE_MARKER = "@@"

LINE_COLUMN = "line_text"
_TRAILING_TABS = r"(?<!\t)\t++\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(col("value").alias(LINE_COLUMN))


def is_adjacency_line() -> Column:
    return col(LINE_COLUMN).contains(TAB)


def parse_adjacency(lines: DataFrame) -> DataFrame:
    """Parse each line that contains a tab into ``(title, links)``, keeping duplicate titles."""
    fields_df = lines.where(is_adjacency_line()).select(_split_fields().alias("fields"))
    return fields_df.select(
        col("fields")[0].alias("title"), _slice_fields(2).alias("links")
    )


def format_adjacency(adjacency: DataFrame) -> DataFrame:
    return adjacency.select(
        concat("title", lit(TAB), array_join("links", TAB)).alias(LINE_COLUMN)
    )


def is_unfit_title(title: Column) -> Column:
    """Return whether a title would fail to round-trip through at least one of these formats."""
    return title.isNull() | title.isin("", PAGE_MARKER) | title.rlike(r"[\t\n\r]")


def is_edge_line() -> Column:
    """Return whether a line starts with two non-empty fields, the first of which is not the page marker."""
    return col(LINE_COLUMN).rlike(r"\A[^\t]+\t[^\t]") & ~col(LINE_COLUMN).startswith(
        PAGE_MARKER + TAB
    )


def parse_edge_list(lines: DataFrame) -> DataFrame:
    """Parse each well-formed line into ``(src, dst)``, including page markers."""
    fields = split(LINE_COLUMN, TAB, 3)
    return lines.where(is_edge_line()).select(
        fields[0].alias("src"), get(fields, 1).alias("dst")
    )


def split_edge_list(edge_list: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a parsed edge list into pages (the marker rows) and edges."""
    is_marker = col("dst") == PAGE_MARKER
    return edge_list.where(is_marker).select(
        col("src").alias("title")
    ), edge_list.where(~is_marker)


def format_edge_list(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Format one line per page and per edge. Fails if a page title equals the page marker."""
    reserved_title_error = raise_error(
        f"an edge list cannot hold a page titled {PAGE_MARKER}"
    )
    title = when(col("title") == PAGE_MARKER, reserved_title_error).otherwise(
        col("title")
    )
    markers = pages.select(title.alias("src"), lit(PAGE_MARKER).alias("dst"))
    return markers.unionByName(edges.select("src", "dst")).select(
        concat_ws(TAB, "src", "dst").alias(LINE_COLUMN)
    )


def parse_state(lines: DataFrame) -> DataFrame:
    """Parse each line into ``(title, rank, links)``. Fails if a rank is missing or not numeric."""

    def unescape(link: Column) -> Column:
        return (
            when(~link.startswith("\\"), link)
            .when(link == r"\E", "")
            .when(link != r"\N", regexp_replace(link, r"\A\\(?=\\+[NE]\z)", ""))
        )

    error_message = concat(lit("state line without a rank: "), col("fields")[0])
    return lines.select(_split_fields().alias("fields")).select(
        col("fields")[0].alias("title"),
        coalesce(get("fields", 1).try_cast("double"), raise_error(error_message)).alias(
            "rank"
        ),
        transform(_slice_fields(3), unescape).alias("links"),
    )


def format_state(state: DataFrame) -> DataFrame:
    """Format state rows as lines, writing each rank with enough precision to round-trip as a double."""

    def escape(link: Column, index: Column) -> Column:
        return (
            when(link.isNull(), r"\N")
            .when((link == "") & (index == size("links") - 1), r"\E")
            .when(
                link.startswith("\\") & link.rlike(r"\A\\+[NE]\z"),
                concat(lit("\\"), link),
            )
            .otherwise(link)
        )

    fields = ["title", col("rank").cast("string"), transform("links", escape)]
    return state.select(concat_ws(TAB, *fields).alias(LINE_COLUMN))


def format_report(ranks: DataFrame) -> DataFrame:
    return ranks.select(
        concat_ws(TAB, "title", col("rank").cast("string")).alias(LINE_COLUMN)
    )


def _split_fields() -> Column:
    line = col(LINE_COLUMN)
    return split(
        when(line.endswith(TAB), regexp_replace(line, _TRAILING_TABS, "")).otherwise(
            line
        ),
        TAB,
    )


def _slice_fields(start: int) -> Column:
    return F.slice("fields", start, size("fields"))
