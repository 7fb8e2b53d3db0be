"""Event-time streaming aggregations: top link targets and editor sessions.

An edit is late if it was received more than a day after it was made. This depends on the edit itself and not
on the order in which files are read, so lateness is evaluated per row and no watermark can drop an on-time
edit. Late edits are written to the ``late`` table.
"""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    bool_or,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    lit,
    posexplode,
    sequence,
    unix_micros,
    when,
)

from linkloom.functions.times import DAY, to_micros, period_index, period_start
from linkloom.operators.edits import is_late
from linkloom.operators.ordering import top_rows
from linkloom.sources.scratch import materialize, materialize_with_metrics
from linkloom.streaming.feed import DeduplicatedEditStream

WINDOW_DAYS = 7
TARGETS_PER_WINDOW = 10
SESSION_GAP = timedelta(minutes=30)


class OnTimeEditStream(DeduplicatedEditStream):
    """Routes late edits to the ``late`` table and passes on-time edits to ``count``."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.late = self.table(
            "late",
            "edit_id bigint, title string, edited_at timestamp, received_at timestamp, editor string, "
            "deleted boolean, targets array<string>",
        )

    def take(self, edits: DataFrame, version: int) -> None:
        self.late.commit(version, edits.where(is_late()))
        self.count(edits.where(~is_late()), version)

    @abstractmethod
    def count(self, edits: DataFrame, version: int) -> None:
        """Update the tables to ``version`` with the batch's on-time edits."""


class TopTargets(OnTimeEditStream):
    """Maintains the most linked targets per 7-day sliding window. Each batch reranks only the affected windows."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.daily = self.table(
            "daily", "day bigint, target string, edits bigint", partition="day"
        )
        self.top = self.table(
            "top",
            "window_start timestamp, position int, target string, edits bigint",
            "window_start",
            "position",
        )

    def count(self, edits: DataFrame, version: int) -> None:
        daily_counts, metrics = materialize_with_metrics(
            edits.select("day", explode("targets").alias("target"))
            .groupBy("day", "target")
            .agg(F.count("*").alias("edits")),
            days=collect_set("day"),
        )
        self.daily.commit(version, daily_counts)
        window_starts = sorted(
            {day - offset for day in metrics["days"] for offset in range(WINDOW_DAYS)}
        )
        if not window_starts:
            return
        window_counts = (
            self.daily.read()
            .where(
                col("day").between(
                    window_starts[0], window_starts[-1] + WINDOW_DAYS - 1
                )
            )
            .withColumn(
                "first_day", explode(sequence(col("day") - (WINDOW_DAYS - 1), "day"))
            )
            .where(col("first_day").isin(window_starts))
            .groupBy(
                period_start(col("first_day"), DAY).alias("window_start"), "target"
            )
            .agg(F.sum("edits").alias("edits"))
        )
        self.top.commit(
            version,
            top_rows(
                window_counts,
                TARGETS_PER_WINDOW,
                [desc("edits"), "target"],
                ["window_start"],
            ),
        )

    def result(self) -> DataFrame:
        return self.top.read()


class EditorSessions(OnTimeEditStream):
    """Sessionizes each editor's edits, starting a new session after a gap of more than 30 minutes.

    Time buckets are as long as the gap, so an editor's edits in one bucket always share a session. Sessionization
    runs over these buckets, of which even the busiest bot has only 48 a day. Each batch recomputes the sessions
    it extends or merges, reading only the stored edits for their days, and retracts their previous rows.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.edits = self.table(
            "edits",
            "editor string, slot bigint, title string, targets array<string>, day bigint",
            partition="day",
        )
        self.sessions = self.table(
            "sessions",
            "editor string, first_at timestamp, last_at timestamp, edits bigint, pages bigint, targets bigint",
            "editor",
            "first_at",
        )

    def count(self, edits: DataFrame, version: int) -> None:
        attributed_edits = edits.where(col("editor").isNotNull()).withColumn(
            "slot", _time_bucket("edited_at")
        )
        self.edits.commit(version, attributed_edits)
        new_spans = attributed_edits.groupBy("editor", "slot").agg(
            F.min("edited_at").alias("start"), F.max("edited_at").alias("end")
        )
        existing_sessions = self.sessions.lookup(
            attributed_edits.select("editor"), before=version
        )
        spans = new_spans.select(
            "editor", "start", "end", lit(True).alias("is_fresh")
        ).union(existing_sessions.select("editor", "first_at", "last_at", lit(False)))
        affected_spans = materialize(_get_affected_session_spans(spans))
        day_range = sequence(
            period_index(col("first_at"), DAY), period_index(col("last_at"), DAY)
        )
        days = (
            affected_spans.select(explode(day_range).alias("day"))
            .agg(collect_set("day"))
            .first()[0]
        )
        if not days:
            return
        candidate_edits = self.edits.read().where(col("day").isin(days))
        retracted_keys = affected_spans.where(~col("is_fresh")).select(
            "editor", col("start").alias("first_at")
        )
        self.sessions.commit(
            version,
            _aggregate_session_counts(affected_spans, candidate_edits),
            removed=retracted_keys,
        )

    def result(self) -> DataFrame:
        return self.sessions.read()


def _time_bucket(timestamp_col: str) -> Column:
    return period_index(col(timestamp_col), SESSION_GAP)


def _get_affected_session_spans(spans: DataFrame) -> DataFrame:
    """Return all spans of sessions that contain a new span, with the session's ``first_at`` and ``last_at``."""
    editor_window = Window.partitionBy("editor").orderBy("start", "end", "is_fresh")
    previous_max_end = F.max("end").over(
        editor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = unix_micros("start") - unix_micros(previous_max_end) > to_micros(
        SESSION_GAP
    )
    session_window = Window.partitionBy("editor", "session")
    return (
        spans.withColumn("opens", is_session_start)
        .withColumn("session", count_if("opens").over(editor_window))
        .withColumns(
            {
                "first_at": F.min("start").over(session_window),
                "last_at": F.max("end").over(session_window),
                "is_touched": bool_or("is_fresh").over(session_window),
            }
        )
        .where("is_touched")
        .select("editor", "start", "is_fresh", "first_at", "last_at")
    )


def _aggregate_session_counts(spans: DataFrame, edits: DataFrame) -> DataFrame:
    session_cols = ["editor", "first_at", "last_at"]
    session_buckets = materialize(
        spans.select(session_cols)
        .distinct()
        .withColumn(
            "slot", explode(sequence(_time_bucket("first_at"), _time_bucket("last_at")))
        )
    )
    return (
        edits.join(session_buckets, ["editor", "slot"])
        .select(
            *session_cols,
            posexplode(array_prepend("targets", col("title"))).alias("index", "name")
        )
        .groupBy(*session_cols, (col("index") == 0).alias("is_page"), "name")
        .count()
        .groupBy(*session_cols)
        .agg(
            F.sum(when(col("is_page"), col("count"))).alias("edits"),
            count_if("is_page").alias("pages"),
            count_if(~col("is_page")).alias("targets"),
        )
    )
