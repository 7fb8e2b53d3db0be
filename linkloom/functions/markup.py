"""Column expressions that extract titles, markup and links from page records.

Tags are matched as literal text and entities are not decoded, so titles and targets are compared exactly as
they appear in the dump.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_remove,
    coalesce,
    get,
    instr,
    lit,
    regexp_extract_all,
    substr,
    substring_index,
    transform,
    when,
)

from linkloom.functions.titles import normalise_title

# A wikilink ends at the next "]]" on its line. If there is none, the second alternative consumes the rest of
# the line, so a long run of unclosed brackets is scanned once rather than once per bracket.
WIKILINK_PATTERN = r"\[(?:(\[.*?)\]\]|\[.*)"
# Matches the text up to the next wikilink or the end of input, also in linear time.
TEXT_SEGMENT_PATTERN = (
    r"\G((?:[^\[]++|\[(?!\[)|\[\[(?!.*?\]\]).*+)*+)(?:\[\[.*?\]\]|\z)"
)
REDIRECT_PATTERN = r'<redirect title="([^"]*)"'


def extract_title(xml: Column) -> Column:
    """Return the record's first title, normalised, or null if it has none."""
    return normalise_title(
        substr(_extract_span(xml, "<title>", "</title>"), lit(len("<title>") + 1))
    )


def extract_markup(xml: Column) -> Column:
    """Return the first revision's markup, including its opening tag, or an empty string if there is none."""
    return coalesce(_extract_span(xml, "<text", "</text>"), lit(""))


def extract_redirect_target(xml: Column) -> Column:
    """Return the title of the redirect target, or null if the page is not a redirect."""
    return normalise_title(get(regexp_extract_all(xml, lit(REDIRECT_PATTERN), 1), 0))


def mentions(markup: Column) -> Column:
    """Return the inner text of every ``[[...]]`` wikilink, in order of appearance."""
    closed_links = array_remove(
        regexp_extract_all(markup, lit(WIKILINK_PATTERN), 1), ""
    )
    return transform(closed_links, lambda link: substr(link, lit(2)))


def extract_text_segments(markup: Column) -> Column:
    """Return the text segments before, between and after wikilinks, excluding the markup's opening tag."""
    tag_end = instr(markup, ">")
    return regexp_extract_all(
        when(tag_end > 0, substr(markup, tag_end + 1)), lit(TEXT_SEGMENT_PATTERN), 1
    )


def mention_target(mention: Column) -> Column:
    """Return the normalised text before the wikilink's first pipe, or null if the wikilink is empty."""
    return when(mention != "", normalise_title(substring_index(mention, "|", 1)))


def extract_anchor_text(mention: Column) -> Column:
    """Return the text after the wikilink's first pipe, or null if there is no pipe."""
    pipe_pos = instr(mention, "|")
    return when(pipe_pos > 0, substr(mention, pipe_pos + 1))


def targets(markup: Column) -> Column:
    """Return all non-null wikilink targets, including duplicates, or an empty array for null markup."""
    return array_compact(transform(mentions(coalesce(markup, lit(""))), mention_target))


def extract_link_targets(markup: Column, title: Column) -> Column:
    """Return the distinct targets in ``markup`` in order of first appearance, excluding self-links to ``title``."""
    return array_except(targets(markup), array(title))


def _extract_span(text: Column, start_tag: str, end_tag: str) -> Column:
    """Return the text from the first ``start_tag`` to the next ``end_tag`` (exclusive), or null if either is missing."""
    remainder = substr(text, instr(text, start_tag))
    return when(
        remainder.startswith(start_tag) & remainder.contains(end_tag),
        substring_index(remainder, end_tag, 1),
    )
