import pytest

from linkloom.errors import OutputExistsError, RejectedInputError
from linkloom.plans import extraction
from linkloom.sources.tables import SCHEMAS
from tests.builders import (
    read_folder_contents,
    write_files,
    make_dataframe,
    read_output_lines,
    rows,
)

# Synthetic test data. The line break inside a link and the truncated last page are deliberate.
DUMP = """<export>
<page><title>A</title><comment>[[D]]</comment><text>[[B]] [[B|again]] [[C c]] [[A]] [[Nowhere]] [[]]</text></page>
<page><title>B</title><text>[[C_c|x|y]] [[a]] [[A#Top]] [[ A ]] [[File:x.png|see [[D]] here]]</text></page>
<page><title>C c</title><text>[[A]] [[C_c]] [[R&amp;D]] [[B|two
lines]]</text><text>[[D]]</text></page>
<page><title>D</title><text bytes="0" /></page>
<page><title>R&amp;D</title><text>[[Nowhere]]</text></page>
<page><title>Talk:A</title><redirect title="A" /><text>#REDIRECT [[A]]</text></page>
<page><title>Talk:A</title><text>[[B]]</text></page>
<page id="9"><title>Attr</title><text>[[A]]</text></page>
<page><title>Cut</title><text>[[A]]
"""
GRAPH = ["A\tB\tC_c", "B\tC_c", "C_c\tA\tR&amp;D", "D\t", "R&amp;D\t", "Talk:A\tA\tB"]
UNTITLED_RECORD = "<page><text>[[A]]</text></page>"
RECORDS = [
    (1, "<page><title>A a</title><text>[[B]] [[B]] [[@@]] [[Red]]</text></page>"),
    (2, "<page><title>B</title></page>"),
    (3, "<page><title>@@</title><text>[[B]]</text></page>"),
    (4, UNTITLED_RECORD),
]


def read_quarantined_values(spark, output, column: str) -> list:
    return [
        value
        for (value,) in rows(
            spark.read.parquet(str(output / "quarantine")).select(column)
        )
    ]


@pytest.fixture
def dump(tmp_path):
    return write_files(tmp_path / "dump", first=DUMP, second=UNTITLED_RECORD)


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def test_build_link_graph_writes_adjacency_lines_and_refuses_to_overwrite(
    spark, dump, output
):
    extraction.build_link_graph(spark, dump, str(output))
    assert sorted(read_output_lines(output / "graph")) == GRAPH
    assert read_quarantined_values(spark, output, "page_xml") == [UNTITLED_RECORD]

    before = read_folder_contents(output)
    with pytest.raises(OutputExistsError):
        extraction.build_link_graph(spark, dump, str(output))
    assert read_folder_contents(output) == before


def test_strict_mode_fails_on_untitled_record_and_rerun_recovers_from_partial_output(
    spark, dump, output
):
    with pytest.raises(RejectedInputError, match="1 records without a title"):
        extraction.build_link_graph(spark, dump, str(output), strict=True)
    assert not (output / "graph").exists()

    write_files(output / "graph", **{"part-00000": "A\tB\nhalf a li"})
    extraction.build_link_graph(spark, dump, str(output))
    assert sorted(read_output_lines(output / "graph")) == GRAPH
    assert read_quarantined_values(spark, output, "page_xml") == [UNTITLED_RECORD]
    assert b"A\tB\nhalf a li" in read_folder_contents(output).values()


def test_extracted_edge_list_converts_to_adjacency_lines(spark, output, tmp_path):
    records = make_dataframe(spark, RECORDS, SCHEMAS["page_records"])
    extraction.extract_edge_list(records, str(output))
    assert sorted(read_output_lines(output / "edges")) == ["A_a\t@@", "A_a\tB", "B\t@@"]
    assert read_quarantined_values(spark, output, "record_id") == [3, 4]
    with pytest.raises(OutputExistsError):
        extraction.extract_edge_list(records, str(output))

    extraction.edge_list_to_adjacency(spark, str(output / "edges"), str(tmp_path))
    assert sorted(read_output_lines(tmp_path / "graph")) == ["A_a\tB", "B\t"]
    with pytest.raises(OutputExistsError):
        extraction.edge_list_to_adjacency(spark, str(output / "edges"), str(tmp_path))


def test_malformed_edge_lines_are_quarantined(spark, output, tmp_path):
    edges = write_files(
        tmp_path / "edges", a="A\tC\nA\tB\tthird\nA\tC\n\nno tab\nA\t\n@@\tA\n"
    )
    extraction.edge_list_to_adjacency(spark, edges, str(output))
    assert read_output_lines(output / "graph") == ["A\tB\tC\tC"]
    assert read_quarantined_values(spark, output, "line_text") == [
        "",
        "@@\tA",
        "A\t",
        "no tab",
    ]


def test_page_table_contains_only_titled_records(spark, output):
    extraction.load_page_table(
        make_dataframe(spark, RECORDS, SCHEMAS["page_records"]), str(output)
    )
    assert rows(spark.read.parquet(str(output / "pages")).drop("markup")) == [
        (1, "A_a"),
        (2, "B"),
        (3, "@@"),
    ]
    assert read_quarantined_values(spark, output, "page_xml") == [UNTITLED_RECORD]


def test_clean_link_table_counts_dropped_rows_by_reason(spark, output):
    titles = make_dataframe(spark, [("A",), ("B",), ("B",), (None,)], "title string")
    links = [("A", "B")] * 3 + [
        ("A", "A"),
        ("A", "b"),
        ("A", ""),
        ("X", "A"),
        (None, "A"),
        ("A", None),
        (None, None),
    ]
    vertices, edges = extraction.clean_link_table(
        titles, make_dataframe(spark, links, SCHEMAS["wiki_links"]), str(output)
    )
    assert (rows(vertices), rows(edges)) == ([("A",), ("B",)], [("A", "B", 3)])
    dropped_counts = dict(rows(spark.read.parquet(str(output / "dropped"))))
    assert dropped_counts == {
        "null_end": 3,
        "self_link": 1,
        "unknown_source": 1,
        "red_link": 2,
        "repeated_link": 2,
    }
