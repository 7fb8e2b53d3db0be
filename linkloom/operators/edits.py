"""Parse the edit feed and track how each page's links change between edits."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    posexplode,
    size,
    sort_array,
    unix_micros,
    when,
)

from linkloom.functions.markup import extract_link_targets
from linkloom.functions.times import to_micros
from linkloom.functions.titles import normalise_title
from linkloom.operators.ordering import last_rows, with_position
from linkloom.sources.scratch import materialize

EDIT_ORDER = ("edited_at", "edit_id")
ALLOWED_DELAY = timedelta(hours=24)


def parse_edits(feed: DataFrame) -> DataFrame:
    """Normalise each edit's title and reduce its markup to ``targets``, ``deleted`` and ``has_markup``.

    ``targets`` is the page's sorted set of link targets after the edit. Also supports streaming DataFrames.
    """
    title = normalise_title(col("title"))
    is_deleted = col("edit_kind") == "delete"
    return feed.select(
        "edit_id",
        title.alias("title"),
        "edited_at",
        "received_at",
        "editor",
        is_deleted.alias("deleted"),
        col("markup").isNotNull().alias("has_markup"),
        sort_array(extract_link_targets(when(~is_deleted, col("markup")), title)).alias(
            "targets"
        ),
    )


def is_late(allowed_delay: timedelta = ALLOWED_DELAY) -> Column:
    """Return whether an edit was received more than ``allowed_delay`` after its event time."""
    return unix_micros("received_at") - unix_micros("edited_at") > to_micros(
        allowed_delay
    )


def last_edits(edits: DataFrame, /, *by: str, **aggregations: Column) -> DataFrame:
    """Return the latest edit for each page. Duplicate deliveries do not affect which edit is selected."""
    return last_rows(edits, EDIT_ORDER, [*by, "title"], **aggregations)


def link_changes(edits: DataFrame) -> DataFrame:
    """Return the targets each edit ``added`` and ``removed`` relative to the page's previous edit.

    ``edits`` must be deduplicated. Each edit is matched to its predecessor by a self-join on title and position,
    which avoids skew even if one page has most of the edits.
    """
    numbered_edits = materialize(
        with_position(
            edits.select("edit_id", "title", "edited_at", "targets"),
            EDIT_ORDER,
            by=["title"],
        )
    )
    previous_edits = numbered_edits.select(
        "title",
        (col("position") + 1).alias("position"),
        col("edit_id").alias("previous_edit_id"),
        col("targets").alias("before"),
    )
    previous_targets = coalesce("before", array())
    return numbered_edits.join(previous_edits, ["title", "position"], "left").select(
        "edit_id",
        "title",
        "edited_at",
        "previous_edit_id",
        array_except("targets", previous_targets).alias("added"),
        array_except(previous_targets, "targets").alias("removed"),
    )


def build_link_history(edits: DataFrame) -> DataFrame:
    """Return one row per link validity interval (SCD Type 2), with the edits that added and removed the link.

    A link's additions and removals alternate, so events 2k - 1 and 2k bound its k-th interval.
    """
    events = link_changes(edits.dropDuplicates(["edit_id"])).select(
        col("title").alias("src"),
        explode(concat("added", "removed")).alias("dst"),
        *EDIT_ORDER,
    )
    is_addition = col("position") % 2 == 1
    return (
        with_position(events, EDIT_ORDER, by=["src", "dst"])
        .groupBy("src", "dst", ceil(col("position") / 2).alias("stay"))
        .agg(
            F.max(when(is_addition, col("edit_id"))).alias("added_edit_id"),
            F.max(when(is_addition, col("edited_at"))).alias("valid_from"),
            F.max(when(~is_addition, col("edit_id"))).alias("removed_edit_id"),
            F.max(when(~is_addition, col("edited_at"))).alias("valid_to"),
        )
        .drop("stay")
    )


def find_contested_links(edits: DataFrame) -> DataFrame:
    """Return links that were removed and restored, with restoration count, last change time and current presence."""
    changes = link_changes(edits.dropDuplicates(["edit_id"]))
    events = changes.select(
        "*", posexplode(concat("added", "removed")).alias("index", "dst")
    )
    is_addition = col("index") < size("added")
    return (
        events.groupBy(col("title").alias("src"), "dst")
        .agg(
            (count_if(is_addition) - 1).alias("restorations"),
            F.max("edited_at").alias("last_changed_at"),
            (count("*") % 2 == 1).alias("stands"),
        )
        .where(col("restorations") > 0)
    )
