from datetime import UTC, date, datetime

from linkloom.operators.edits import parse_edits
from linkloom.plans.rank_history import monthly_rank_history
from linkloom.plans.stored_graph import StoredGraph
from linkloom.sources.tables import SCHEMAS
from tests.builders import read_folder_contents, make_dataframe, rows


def records(spark, **markup_by_title: str):
    pages = (
        f"<page><title>{title}</title><text>{text}</text></page>"
        for title, text in markup_by_title.items()
    )
    return make_dataframe(spark, enumerate(pages), SCHEMAS["page_records"])


def feed(spark, *edits: tuple):
    """Build page edits from ``(edit_id, title, kind, month, markup)`` tuples, each timestamped at the start of its month."""
    month_starts = {
        month: datetime(2024, month, 1, tzinfo=UTC) for *_, month, _ in edits
    }
    edit_rows = [
        (*edit[:3], month_starts[edit[3]], month_starts[edit[3]], None, edit[4])
        for edit in edits
    ]
    return make_dataframe(spark, edit_rows, SCHEMAS["page_edits"])


def test_merge_upserts_and_deletes_but_ignores_stale_edits(spark, tmp_path):
    graph = StoredGraph(spark, str(tmp_path))
    graph.load_dump(records(spark, A="[[B]] [[New page]]", B="[[A]]", C="[[A]]"))
    batch = feed(
        spark,
        (5, "New page", "create", 8, "[[C]]"),
        (6, "B", "delete", 8, None),
        (7, "C", "edit", 8, ""),
    )
    expected = [("A", ["New_page"], None), ("C", [], 7), ("New_page", ["C"], 5)]
    assert graph.merge(parse_edits(batch)) == 3
    assert rows(graph.adjacency()) == expected

    before = read_folder_contents(tmp_path)
    stale_batch = feed(
        spark, (9, "B", "edit", 7, "[[A]]"), (1, "C", "edit", 8, "[[A]]")
    )
    assert (graph.merge(parse_edits(batch)), graph.merge(parse_edits(stale_batch))) == (
        0,
        0,
    )
    graph.load_dump(records(spark, Other="[[A]]"))
    assert read_folder_contents(tmp_path) == before


def test_rerun_overwrites_only_requested_month(spark, tmp_path):
    dump = records(spark, Hub="[[L0]]", **{f"L{leaf}": "[[Hub]]" for leaf in range(29)})
    edits = [(1, "X", "create", 7, ""), (2, "Y", "create", 8, "")]
    initial_history = monthly_rank_history(dump, feed(spark, *edits), str(tmp_path))
    july, august = date(2024, 7, 1), date(2024, 8, 1)
    assert rows(initial_history.select("month_start", "n").distinct()) == [
        (july, 31),
        (august, 32),
    ]

    updated_history = monthly_rank_history(
        dump, feed(spark, *edits, (3, "Z", "create", 7, "")), str(tmp_path), [august]
    )
    expected = [
        (july, "Hub", 31),
        (july, "L0", 31),
        (august, "Hub", 33),
        (august, "L0", 33),
    ]
    assert rows(updated_history.select("month_start", "title", "n")) == expected
