"""Find unlinked mentions, where a page's text contains another page's title without linking to it.

Texts and titles are tokenised into alphanumeric runs and single other characters. A title can only match where
its *prefix*, up to its first three tokens, matches. Matching therefore takes two equi-joins: one on the prefix
hash (``opening``) to find candidate lengths, and one on the full candidate strings. The title list never has to
fit on one machine, and titles can be any length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    flatten,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from linkloom.functions import markup
from linkloom.functions.titles import normalise_title
from linkloom.operators.extract import candidate_links
from linkloom.operators.graph import distinct_pages, remove_red_links
from linkloom.operators.placement import repartition_for_fanout
from linkloom.sources.scratch import materialize

PREFIX_TOKENS = 3

_TOKEN_PATTERN = r"(?s)[\p{L}\p{N}]+|."


def unlinked_mentions(pages: DataFrame) -> DataFrame:
    """Return ``(src, dst, occurrences)`` from ``(title, markup)`` records where no ``src`` record links to ``dst``.

    An occurrence must be outside any ``[[...]]`` and have no letter or number directly before or after it. Spaces
    are treated as underscores, matching is case-sensitive, and overlapping occurrences are all counted.
    """
    titles = distinct_pages(pages)
    tokens = col("tokens")
    title_prefixes = materialize(
        titles.select(_tokenize(col("title")).alias("tokens"))
        .select(
            xxhash64(F.slice(tokens, 1, PREFIX_TOKENS)).alias("opening"),
            size(tokens).alias("length"),
        )
        .distinct()
    )
    segments = materialize(
        repartition_for_fanout(pages.select("title", "markup"), "title", "markup")
        .select(
            col("title").alias("src"),
            explode_outer(markup.extract_text_segments(col("markup"))).alias("text"),
        )
        .where(col("text") != "")
        .withColumns(
            {
                "text": normalise_title(col("text")),
                "stretch": monotonically_increasing_id(),
            }
        )
    )
    tokenised = explode(array(_tokenize(col("text"))))
    candidate_spans = (
        segments.withColumn("tokens", tokenised)
        .select(
            "stretch",
            inline(
                flatten(transform(tokens, lambda _, start: _prefixes_at(tokens, start)))
            ),
        )
        .join(title_prefixes, "opening")
        .groupBy("stretch")
        .agg(collect_set(struct("start", "length")).alias("tries"))
    )

    def extract_span_text(span: Column) -> Column:
        end = span["start"] + span["length"]
        is_valid_span = (end <= size(tokens)) & ~_is_word(get(tokens, end))
        return when(
            is_valid_span,
            array_join(F.slice(tokens, span["start"] + 1, span["length"]), ""),
        )

    candidate_mentions = (
        segments.join(candidate_spans, "stretch")
        .withColumn("tokens", tokenised)
        .select("src", explode(transform("tries", extract_span_text)).alias("dst"))
        .where(col("src") != col("dst"))
        .groupBy("src", "dst")
        .agg(count("*").alias("occurrences"))
    )
    links = candidate_links(
        pages.withColumn(
            "targets", markup.extract_link_targets(col("markup"), col("title"))
        )
    )
    return remove_red_links(candidate_mentions, titles).join(
        links.distinct(), ["src", "dst"], "left_anti"
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def _is_word(token: Column) -> Column:
    return token.rlike(r"\A[\p{L}\p{N}]").eqNullSafe(True)


def _prefixes_at(tokens: Column, start: Column) -> Column:
    """Return ``(start, opening)`` for each possible title prefix at ``start``; empty directly after a word."""
    prefix_hashes = (
        xxhash64(F.slice(tokens, start + 1, length))
        for length in range(1, PREFIX_TOKENS + 1)
    )
    prefixes = array(
        *(
            struct(start.alias("start"), prefix_hash.alias("opening"))
            for prefix_hash in prefix_hashes
        )
    )
    return when(_is_word(get(tokens, start - 1)), array()).otherwise(prefixes)
