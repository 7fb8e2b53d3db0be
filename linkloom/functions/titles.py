"""Column expressions for page titles and link targets."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    collate,
    length,
    lit,
    lower,
    octet_length,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
    transform,
    when,
)

CATEGORY_PREFIX = "Category:"


def normalise_title(text: Column) -> Column:
    """Replace spaces with underscores, without trimming, case-folding or decoding."""
    return replace(text, lit(" "), lit("_"))


def fold_case(text: Column) -> Column:
    """Convert to lowercase using Unicode rules, regardless of the executor's locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def strip_section(target: Column) -> Column:
    return substring_index(target, "#", 1)


def is_category(title: Column) -> Column:
    return title.startswith(CATEGORY_PREFIX)


def extract_namespace_prefix(title: Column) -> Column:
    """Return the text before the first colon, or an empty string if there is no colon."""
    return when(title.contains(":"), substring_index(title, ":", 1)).otherwise("")


def extract_search_terms(title: Column) -> Column:
    """Return the title's distinct alphanumeric tokens, lowercased."""
    return array_distinct(
        transform(regexp_extract_all(title, lit(r"[\p{L}\p{N}]+"), 0), fold_case)
    )


def fuzzy_match_key(text: Column) -> Column:
    """Build a normalised key that matches common variants of a title.

    The key ignores section anchors, a leading colon, extra spaces and underscores, accent encoding and case.
    Spark has no Unicode normalisation, so that step runs in a pandas UDF, for non-ASCII titles only.
    """
    stripped = regexp_replace(strip_section(text), r"\A:", "")
    cleaned = btrim(regexp_replace(stripped, "[ _]+", "_"), lit("_"))
    normalise_nfc = pandas_udf(lambda texts: texts.str.normalize("NFC"), "string")
    non_ascii_text = when(octet_length(text) > length(text), cleaned)
    return fold_case(coalesce(normalise_nfc(non_ascii_text), cleaned))
