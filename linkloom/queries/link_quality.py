"""Data quality reports on broken links, missing pages, title collisions and link changes."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import link_quality, mentions, namespaces, redirects
from linkloom.queries import inputs
from linkloom.sources.tables import read_table


def link_cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the mentions removed by each cleaning rule, per page."""
    return link_quality.cleaning_funnel(inputs.record_pages(spark, tables_dir))


def wanted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return missing link targets with the total rank of the pages that link to them."""
    links = read_table(spark, tables_dir, "wiki_links")
    ranks = read_table(spark, tables_dir, "saved_ranks")
    return link_quality.wanted_pages(inputs.pages(spark, tables_dir), links, ranks)


def red_link_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest corrections for red link targets that match an existing title after normalisation."""
    titles = read_table(spark, tables_dir, "wiki_titles")
    links = read_table(spark, tables_dir, "wiki_links")
    return link_quality.red_link_repairs(titles, links)


def title_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find records with duplicate titles, ignoring case."""
    return link_quality.title_collisions(read_table(spark, tables_dir, "page_records"))


def namespace_link_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count valid and red links by source and target namespace."""
    links = read_table(spark, tables_dir, "wiki_links")
    prefixes = read_table(spark, tables_dir, "wiki_namespaces")
    return namespaces.namespace_link_matrix(
        inputs.pages(spark, tables_dir), links, prefixes
    )


def dump_link_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the links added or removed between the two dumps, with the cause of each change."""
    return link_quality.link_diff(
        inputs.dump_outlinks(spark, tables_dir),
        inputs.record_outlinks(spark, tables_dir),
    )


def resolve_redirects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve each redirect to its final target, flagging broken redirects and loops."""
    records = redirects.redirect_records(read_table(spark, tables_dir, "page_records"))
    return redirects.resolve_redirects(redirects.title_directory(records))


def redirect_link_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the links that point to a redirect, with the resolved target to use instead."""
    return redirects.redirect_link_fixes(
        redirects.redirect_records(read_table(spark, tables_dir, "page_records"))
    )


def unlinked_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find titles that a page mentions but never links to, as link suggestions for editors."""
    return mentions.unlinked_mentions(inputs.record_pages(spark, tables_dir))
