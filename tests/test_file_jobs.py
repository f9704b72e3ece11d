"""CLI tests for the file-to-file jobs: formats, restarts and input validation.

The dumps and corrupt files used here are synthetic.
"""

from pathlib import Path

import pytest

from linkloom import cli
from linkloom.jobs import dumps, rank_states
from linkloom.jobs.graph_tables import write_sorted_scores
from linkloom.jobs.link_lists import MALFORMED_DIR
from linkloom.operators.link_lists import build_inlink_lists, parse_state_lines
from linkloom.plans.settings import session_settings
from linkloom.sources import text_files
from linkloom.sources.tables import SCHEMAS, read_table
from linkloom.streaming.links import InlinkCountStream
from tests.brute_force import BruteForceWiki
from tests.helpers import (
    collect_by_key,
    frame,
    read_output_lines,
    list_part_files,
    collect_sorted_rows,
    write_files,
    write_tables,
)

LEAVES = ["$", "1999", "NaN", *(f"L{i}" for i in range(8))]
PAGES = [*LEAVES, "Hub", "Paris,_Texas"]
LINKS = [(page, "Hub") for page in [*LEAVES, "Hub", "$"]] + [("$", "1999")]
WIKI = BruteForceWiki(PAGES, LINKS)
OUTLINK_LINES = sorted(
    page + "\t" + "\t".join(sorted(dst for src, dst in LINKS if src == page))
    for page in PAGES
)


class InjectedFailure(Exception):
    pass


def make_page_record(title, body):
    return f"<page><title>{title}</title><text>{body}</text></page>\n"


@pytest.fixture
def dump(tmp_path):
    leaf_xml = "".join(
        make_page_record(page, "[[Hub]] [[Hub|again]] [[Missing]]") for page in LEAVES
    )
    other_xml = (
        make_page_record("Hub", "[[Hub#top]] [[Paris, Texas]]")
        + make_page_record("Paris, Texas", "")
        + make_page_record("", "[[Hub]]")
    )
    truncated_xml = (
        make_page_record("$", "[[1999]] [[Hub]]") + "<page><title>Cut</title>"
    )
    files = {"1.xml.gz": leaf_xml, "2.xml.bz2": other_xml, "3.xml": truncated_xml}
    return write_files(tmp_path / "dump", files)


@pytest.fixture
def run(spark):
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame that is written or checkpointed."""
    df_class = type(spark.range(0))
    captured_plans = []

    def capture_plan(action):
        def wrapper(df, *args):
            captured_plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df, *args)

        return wrapper

    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    monkeypatch.setattr(df_class, "checkpoint", capture_plan(df_class.checkpoint))
    return captured_plans


def fail_after_call(patch, module, name, call_number):
    """Patch a function to raise InjectedFailure after completing call `call_number` (1-based)."""
    original, calls = getattr(module, name), []

    def wrapper(*args):
        calls.append(original(*args))
        if len(calls) == call_number:
            raise InjectedFailure

    patch.setattr(module, name, wrapper)


def read_rank_report(report_dir):
    return [
        (page, float(rank))
        for page, rank in (line.split("\t") for line in read_output_lines(report_dir))
    ]


def test_results_are_published_atomically_and_restart_skips_completed_stages(
    spark, run, dump, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        fail_after_call(patch, text_files, "write_report", 1)
        run("rank-dump", dump, output_dir)
    assert list_part_files(output_dir / "results/outlinks") and not list(
        output_dir.glob("results/**/_SUCCESS")
    )
    assert dumps.find_published_results(spark, str(output_dir)) is None

    monkeypatch.delattr(dumps, "scan_dump")
    monkeypatch.delattr(dumps, "rank_snapshots")
    assert dumps.dump_to_rank_reports(spark, dump, str(output_dir)) == dumps.DumpIssues(
        ["3.xml"], 1
    )
    results_dir = Path(dumps.find_published_results(spark, str(output_dir)))
    assert sorted(read_output_lines(results_dir / "outlinks")) == OUTLINK_LINES
    assert read_output_lines(results_dir / "page-count") == ["N=\t13"]
    for iteration in (1, 8):
        rank = WIKI.ranks(iteration)["Hub"]
        assert read_rank_report(results_dir / f"report-{iteration}") == [
            ("Hub", pytest.approx(rank))
        ]
    with pytest.raises(ValueError, match="other arguments"):
        run("rank-dump", dump, output_dir, "--damping", 0.5)


def test_individual_commands_run_as_a_pipeline(run, dump, tmp_path):
    inlinks, outlinks, count, initial_state, next_state, report = (
        tmp_path / name for name in "in out n r0 r1 report".split()
    )
    run("inlinks", dump, inlinks)
    assert {
        "1999\t$",
        "NaN\t",
        "\t".join(["Hub", *sorted([*LEAVES, "$", "Hub"])]),
    } < set(read_output_lines(inlinks))
    run("transpose", inlinks, outlinks)
    assert sorted(read_output_lines(outlinks)) == OUTLINK_LINES
    run("count", outlinks, count)
    run("init", outlinks, initial_state, count)
    assert {f"$, {1 / 13}\t1999\tHub\tHub", f"Paris,_Texas, {1 / 13}\t"} < set(
        read_output_lines(initial_state)
    )
    run("advance", initial_state, next_state, count)
    run("report", next_state, report, count, "--report-factor", 0)
    sorted_ranks = sorted(
        WIKI.ranks(1).items(), key=lambda entry: (-entry[1], entry[0])
    )
    assert read_rank_report(report) == [
        (page, pytest.approx(rank)) for page, rank in sorted_ranks
    ]
    assert len(list_part_files(report)) == len(list_part_files(count)) == 1


def test_resumed_run_matches_uninterrupted_run(spark, run, tmp_path, monkeypatch):
    outlinks = write_files(
        tmp_path / "lists", {"part": "\n".join([*OUTLINK_LINES, "\tno page", "$\t19"])}
    )
    run_dir = tmp_path / "run"
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        fail_after_call(patch, text_files, "write_rank_state", 4)
        run("run", outlinks, run_dir)
    assert sorted(rank_states.list_saved_states(spark, str(run_dir))) == [0, 1, 2]
    assert read_output_lines(run_dir / "iteration-0" / MALFORMED_DIR) == ["\tno page"]

    write_files(run_dir / "iteration-3", {"part-00000": "Hub, 9.0\t\n"})
    partial_output = read_output_lines(run_dir / "iteration-3")
    completed_files = list_part_files(run_dir / "iteration-2")
    final_ranks = collect_by_key(rank_states.resume_rank_run(spark, str(run_dir)))
    assert final_ranks == {
        page: (pytest.approx(rank), page == "Hub")
        for page, rank in WIKI.ranks().items()
    }
    assert read_rank_report(run_dir / "report-8") == [("Hub", final_ranks["Hub"][0])]
    assert list_part_files(run_dir / "iteration-2") == completed_files
    assert read_output_lines(run_dir / "iteration-3") == partial_output
    assert (
        collect_by_key(rank_states.resume_rank_run(spark, str(run_dir))) == final_ranks
    )


@pytest.mark.parametrize("count", [None, "", "N=\tmany\n", "N=\t1\nN=\t2\n", "N=\t0\n"])
def test_missing_or_invalid_page_count_fails_job(run, tmp_path, count):
    write_files(
        tmp_path, {"state": "a, 0.5\t\n", **({} if count is None else {"count": count})}
    )
    with pytest.raises((FileNotFoundError, ValueError), match="count"):
        run("advance", tmp_path / "state", tmp_path / "next", tmp_path / "count")
    assert not (tmp_path / "next").exists()


def test_external_state_is_scanned_once_and_report_does_not_shuffle_links(
    spark, run, tmp_path, plans
):
    write_files(
        tmp_path,
        {"state": "a, 0.5\tb\tb\na, 0.5\tb\nb, 0.25\t\nbad\nbad\n", "count": "N=\t2\n"},
    )
    run(
        "advance",
        tmp_path / "state",
        tmp_path / "next",
        tmp_path / "count",
        "--damping",
        0.5,
    )
    assert sorted(read_output_lines(tmp_path / "next")) == ["a, 0.25\tb\tb", "b, 0.5\t"]
    assert read_output_lines(tmp_path / "next" / MALFORMED_DIR) == ["bad", "bad"]
    assert sum(plan.count("FileScan text") for plan in plans) == 1

    state_df, _ = parse_state_lines(
        text_files.read_lines(spark, f"{tmp_path}/state"), with_links=False
    )
    assert collect_by_key(state_df) == {"a": (0.5, [], "0.5"), "b": (0.25, [], "0.25")}
    assert "substring_index" in plans[-1].partition("Exchange")[2].splitlines()[1]


def test_red_links_are_filtered_once_for_ranks_and_link_lists(
    run, dump, tmp_path, plans
):
    run("rank-dump", dump, tmp_path / "out", "--report-at", 1)
    assert sum(plan.count("Generate explode(targets") for plan in plans) == 1


@pytest.mark.usefixtures("as_if_huge")
def test_hot_key_link_list_is_streamed_into_one_line(spark, tmp_path):
    pages = [f"é{number}" for number in range(100)]
    links = [(page, target) for page in pages for target in (pages[0], page, page)]
    inlink_lists = build_inlink_lists(
        frame(spark, zip(pages), "page string"),
        frame(spark, links, "src string, dst string"),
    )
    assert (
        max(len(text) for _, _, text, _ in collect_sorted_rows(inlink_lists.runs()))
        < 50
    )
    text_files.write_link_lists(inlink_lists, f"{tmp_path}/in links %20")
    expected = (
        "\t".join([page, *sorted(src for src, dst in links if dst == page)])
        for page in pages
    )
    assert sorted(read_output_lines(tmp_path / "in links %20")) == sorted(expected)


def test_existing_output_is_not_overwritten(run, tmp_path):
    write_files(tmp_path / "taken", {"part-0": "mine\n"})
    with pytest.raises(FileExistsError):
        run("transpose", tmp_path / "taken", tmp_path / "taken")
    assert read_output_lines(tmp_path / "taken") == ["mine"]


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "rank-dump in",
        "rank-dump in out extra",
        "run in out --damping 1",
        "query unknown in out",
        "stream link-changes a b",
        "query rank_pages in out --keep tables",
    ],
)
def test_invalid_arguments_are_rejected(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments.split())


def test_query_result_is_saved_as_parquet(spark, run, odd_tables, tmp_path):
    run("query", "duplicate_titles", odd_tables, tmp_path / "out")
    assert "Hub" in collect_by_key(spark.read.parquet(str(tmp_path / "out")))


@pytest.mark.parametrize(
    ("command", "tags", "rows"),
    [
        ("audit-dump", [], 3),
        ("index-dump", [], 15),
        ("cut-records", ["<title>", "</title>"], 16),
    ],
)
def test_dump_inspection_results_are_saved_as_parquet(
    spark, run, dump, tmp_path, command, tags, rows
):
    run(command, dump, tmp_path / "out", *tags)
    assert spark.read.parquet(str(tmp_path / "out")).count() == rows


def test_stream_processes_available_data_and_stops(spark, run, tmp_path):
    tables = write_tables(tmp_path, page_titles=enumerate("ab"))
    frame(spark, [("a", "b", None)] * 2, SCHEMAS["page_links"]).write.parquet(
        f"{tmp_path}/arrivals"
    )
    run(
        "stream",
        "inlink-counts",
        tmp_path / "arrivals",
        tmp_path / "store",
        "--tables",
        tables,
    )
    job = InlinkCountStream(
        spark, f"{tmp_path}/store", read_table(spark, tables, "page_titles")
    )
    assert collect_by_key(job.result()) == {"b": (2, 1, None)}


def test_scores_are_globally_sorted_across_part_files(spark, tmp_path):
    scores = [(f"p{i}", float(1 + i % 7)) for i in range(200)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        write_sorted_scores(
            frame(spark, scores, "page string, old_rank double"),
            str(tmp_path / "sorted"),
        )
    assert len(list_part_files(tmp_path / "sorted")) > 1
    assert read_rank_report(tmp_path / "sorted") == sorted(
        scores, key=lambda score: (-score[1], score[0])
    )
