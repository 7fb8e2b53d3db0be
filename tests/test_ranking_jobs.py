import pytest

from linkloom.errors import OutputExistsError, RejectedInputError
from linkloom.plans import ranking, results, staged, stepwise
from linkloom.plans.ranking import RankSettings
from tests.builders import (
    read_folder_contents,
    write_files,
    make_dataframe,
    read_output_lines,
    rows,
)

# Eighteen leaves link to two hubs. The hubs link to each other, so their ranks are equal.
ADJACENCY_LISTS = {
    "H2": ["H1"],
    "H1": ["H2"],
    **{f"L{leaf}": ["H1", "H2"] for leaf in range(18)},
}
GRAPH = "".join(
    f"{title}\t" + "\t".join(links) + "\n" for title, links in ADJACENCY_LISTS.items()
)
DUMP = "".join(
    f"<page><title>{title}</title><text>[[{']] [['.join(links)}]]</text></page>\n"
    for title, links in ADJACENCY_LISTS.items()
)
HUB_RANKS = {1: 0.432500011921, 8: 0.432500057817}


def assert_report(folder, step: int) -> None:
    assert (folder / f"iter{step}.out").is_file()
    report_rows = [
        line.split("\t") for line in read_output_lines(folder / f"iter{step}.out")
    ]
    expected = pytest.approx(HUB_RANKS[step], abs=1e-12)
    assert [(title, float(rank)) for title, rank in report_rows] == [
        ("H1", expected),
        ("H2", expected),
    ]


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def graph_dir(tmp_path):
    return write_files(tmp_path / "input", lists=GRAPH, flawed="no tab\n")


def test_ranking_writes_node_count_reports_and_graph(spark, graph_dir, output):
    ranking.rank_report(spark, graph_dir, str(output))
    assert_report(output, 1)
    assert_report(output, 8)
    assert (output / "num_nodes").read_text() == "20\n"
    assert sorted(read_output_lines(output / "graph")) == sorted(
        [*GRAPH.splitlines(), "no tab"]
    )
    assert rows(spark.read.parquet(str(output / "quarantine"))) == [("no tab",)]


@pytest.mark.parametrize("name", ["graph", "num_nodes", "iter1.out", "iter8.out"])
def test_existing_outputs_are_not_overwritten(spark, graph_dir, output, name):
    write_files(output, **{name: "precious"})
    with pytest.raises(OutputExistsError, match=name):
        ranking.rank_report(spark, graph_dir, str(output))
    assert read_folder_contents(output) == {output / name: b"precious"}


def test_strict_mode_rejects_line_without_tab(spark, graph_dir, output):
    with pytest.raises(RejectedInputError, match="lines without a tab"):
        ranking.rank_report(spark, graph_dir, str(output), strict=True)
    assert [path.name for path in output.iterdir()] == ["quarantine"]


def test_restart_reuses_graph_and_writes_remaining_reports(
    spark, output, tmp_path, monkeypatch
):
    write_report = results.write_report

    def interrupt_on_last_report(report, path, single_file):
        if path.endswith("iter8.out"):
            raise KeyboardInterrupt
        write_report(report, path, single_file)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(results, "write_report", interrupt_on_last_report)
        ranking.dump_to_rank_report(
            spark, write_files(tmp_path / "dump", a=DUMP), str(output)
        )
    before = read_folder_contents(output)

    ranking.dump_to_rank_report(spark, str(tmp_path / "not read again"), str(output))
    assert before.items() < read_folder_contents(output).items()
    assert_report(output, 1)
    assert_report(output, 8)
    with pytest.raises(OutputExistsError):
        ranking.dump_to_rank_report(spark, str(tmp_path / "dump"), str(output))


def stop(*_):
    raise KeyboardInterrupt


@pytest.mark.parametrize("title", ["", "Tab\tand\nline"])
def test_restart_output_is_identical_when_title_is_empty_or_has_delimiters(
    spark, tmp_path, monkeypatch, title
):
    linking_pages = "".join(
        f"<page><title>Fan{index}</title><text>[[|x]] [[H1]]</text></page>"
        for index in range(20)
    )
    dump = write_files(
        tmp_path / "dump",
        a=f"{DUMP}{linking_pages}<page><title>{title}</title><text>[[H2]]</text></page>",
    )
    ranking.dump_to_rank_report(spark, dump, str(tmp_path / "whole"))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(results, "write_node_count", stop)
        ranking.dump_to_rank_report(spark, dump, str(tmp_path / "stopped"))
    ranking.dump_to_rank_report(spark, dump, str(tmp_path / "stopped"))
    for name in ("num_nodes", "iter1.out", "iter8.out"):
        assert (
            (tmp_path / "stopped" / name).read_bytes()
            == (tmp_path / "whole" / name).read_bytes()
            != b""
        )


def test_staged_run_persists_every_stage_and_reuses_completed_stages(
    spark, output, tmp_path, monkeypatch
):
    invalid_pages = "".join(
        f"<page><title>{title}</title><text>[[H1]]</text></page>"
        for title in ("", "@@", "a\tb", "a\rb")
    )
    staged.staged_dump_ranking(
        spark,
        write_files(tmp_path / "dump", a=DUMP + invalid_pages),
        str(output),
        edges_only=True,
    )
    assert sorted(path.name for path in output.iterdir()) == ["edges", "quarantine"]
    assert spark.read.parquet(str(output / "quarantine")).count() == 4

    write_files(output / "temp" / "iter3.out", **{"part-0": "H1\t0.9\n"})
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(results, "write_report", stop)
        staged.staged_dump_ranking(spark, str(tmp_path / "not read again"), str(output))
    before = read_folder_contents(output)
    state_rows = rows(
        staged.staged_dump_ranking(spark, str(tmp_path / "not read again"), str(output))
    )
    assert before.items() < read_folder_contents(output).items()
    assert (
        len(state_rows),
        state_rows[0],
        read_output_lines(output / "num_nodes"),
    ) == (9 * 20, (0, "H1", 0.05, 1, None), ["20"])
    assert sorted(read_output_lines(output / "graph")) == sorted(GRAPH.splitlines())
    assert_report(output, 1)
    assert_report(output, 8)
    with pytest.raises(OutputExistsError):
        staged.staged_dump_ranking(spark, str(tmp_path / "dump"), str(output))


def test_lines_are_counted_during_quarantine_write(
    spark, graph_dir, output, monkeypatch
):
    monkeypatch.setattr(type(spark.range(0)), "count", stop)
    ranking.rank_report(spark, graph_dir, str(output))
    assert read_output_lines(output / "num_nodes") == ["20"]


def test_large_report_is_ordered_with_distributed_sort(
    scattered, graph_dir, output, monkeypatch
):
    monkeypatch.setattr(ranking.report, "ROWS_SORTED_BY_ONE_TASK", 1)
    ranking.rank_report(scattered, graph_dir, str(output))
    assert_report(output, 1)
    assert_report(output, 8)


@pytest.mark.parametrize("single_file", [True, False])
def test_saved_rank_report_is_sorted_across_partitions(scattered, output, single_file):
    rank_rows = [(f"P{page}", 3.0 + page * 7 % 11) for page in range(200)]
    ranks = make_dataframe(scattered, rank_rows, "title string, scaled_rank double")
    ranking.saved_rank_report(
        ranks, 3, str(output), RankSettings(single_file=single_file)
    )
    expected = sorted((-value, title) for title, value in rank_rows if value > 5)
    assert read_output_lines(output / "iter3.out") == [
        f"{title}\t{-value / 200}" for value, title in expected
    ]
    with pytest.raises(OutputExistsError):
        ranking.saved_rank_report(ranks, 3, str(output))


def test_report_file_is_empty_when_no_page_exceeds_threshold(spark, output):
    ranking.saved_rank_report(
        make_dataframe(spark, [("A", 5.0)], "title string, scaled_rank double"),
        3,
        str(output),
    )
    assert (output / "iter3.out").read_bytes() == b""


def test_stepwise_ranking_can_be_advanced_stopped_and_resumed(spark, graph_dir, output):
    work_dir = output / "temp"
    stepwise.start_ranking(spark, graph_dir, str(work_dir))
    assert "H1\t0.05\tH2" in read_output_lines(work_dir / "iter0.out")
    stepwise.advance_state(
        spark, str(work_dir / "iter0.out"), 20, str(work_dir / "iter1.out")
    )
    with pytest.raises(OutputExistsError):
        stepwise.advance_state(
            spark, str(work_dir / "iter0.out"), 20, str(work_dir / "iter1.out")
        )

    stepwise.resume_ranking(spark, str(output), RankSettings(at=[3]))
    write_files(work_dir / "iter4.ranks", **{"part-0": "half written"})
    write_files(work_dir / "iter6.out", **{"part-0": "H1\t0.9\n"})
    final_ranks = rows(stepwise.resume_ranking(spark, str(output)))
    assert_report(output, 1)
    assert_report(output, 8)
    assert [title for title, _, reported in final_ranks if reported] == ["H1", "H2"]
    assert not (work_dir / "iter1.ranks").exists()

    before = read_folder_contents(output)
    assert rows(stepwise.resume_ranking(spark, str(output))) == final_ranks
    assert read_folder_contents(output) == before


def test_resume_requires_page_count_and_complete_state(spark, output):
    with pytest.raises(RejectedInputError, match="page count"):
        stepwise.resume_ranking(spark, str(output))
    write_files(output / "temp", num_nodes="7\n")
    with pytest.raises(RejectedInputError, match="no completely saved state"):
        stepwise.resume_ranking(spark, str(output))
