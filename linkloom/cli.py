"""Build, rank and analyse the link graph of a wiki. Paths may be any URI that Spark can access."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs import dump_files, dumps, link_lists, rank_states, releases
from linkloom.queries import estimates, models, ranks, records, scores, structure
from linkloom.session import build_session
from linkloom.sources.dumps import scan_tagged_records
from linkloom.sources.folders import SUCCESS_MARKER, exists, publishing
from linkloom.sources.tables import read_table
from linkloom.streaming.edits import (
    CurrentOutlinkStream,
    EditBurstStream,
    LinkChangeStream,
    TrendingTargetStream,
)
from linkloom.streaming.links import (
    InlinkCountStream,
    LinkGraphStream,
    RankRefreshStream,
)


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in `modules`, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = get_public_functions(records, ranks, scores, structure, estimates, models)

# Maps each stream name to its job class and the static tables it reads.
STREAMS = {
    "link-graph": (LinkGraphStream, []),
    "inlink-counts": (InlinkCountStream, ["page_titles"]),
    "rank-refresh": (RankRefreshStream, ["page_titles"]),
    "current-outlinks": (CurrentOutlinkStream, []),
    "link-changes": (LinkChangeStream, ["dump_records"]),
    "trending-targets": (TrendingTargetStream, []),
    "edit-bursts": (EditBurstStream, []),
}


def _damping(text: str) -> float:
    if not 0 <= float(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 0 and below 1")
    return float(text)


def _whole_number(text: str) -> int:
    if not text.isdecimal():
        raise argparse.ArgumentTypeError("must be a whole number")
    return int(text)


def _text(text: str) -> str:
    if not text:
        raise argparse.ArgumentTypeError("must not be empty")
    return text


_OPTIONS = {
    "--damping": {
        "type": _damping,
        "help": "the chance of following a link instead of jumping (0.85)",
    },
    "--iterations": {"type": _whole_number, "help": "the number of rank updates (8)"},
    "--report-at": {
        "type": _whole_number,
        "nargs": "+",
        "help": "the iterations to report (1 8)",
    },
    "--report-factor": {
        "type": float,
        "help": "report pages with at least this many times 1/N (5)",
    },
    "--files": {"type": _whole_number, "help": "the number of files to write (16)"},
    "--compression": {
        "choices": ["none", "gzip", "bzip2"],
        "help": "their compression (gzip)",
    },
    "--strict": {"action": "store_true", "help": "fail if a file is cut off"},
    "--tables": {"type": _text, "help": "the folder of the fixed input tables"},
    "--keep": {
        "type": _text,
        "help": "a new folder for the tables and the report that the analysis stores",
    },
    "--every": {
        "type": _text,
        "help": "keep watching at this interval, such as '1 minute'",
    },
    "--files-per-batch": {
        "type": _whole_number,
        "help": "the most files in one batch (1000)",
    },
}


def _save_result(
    spark: SparkSession, output: str, compute_result: Callable[[], DataFrame]
) -> None:
    """Publish a result as Parquet, computing it only after checking that `output` is available."""
    with publishing(spark, output):
        compute_result().write.parquet(output)


def _audit_dump(
    spark: SparkSession, dump: str, output: str, strict: bool = False
) -> None:
    """Find dump files that are truncated, have no records, or contain untitled or merged records."""
    _save_result(spark, output, lambda: dumps.audit_dump(spark, dump, strict))


def _index_dump(spark: SparkSession, dump: str, output: str) -> None:
    """Save the byte offset and length of every record in a dump."""
    _save_result(spark, output, lambda: dumps.index_dump(spark, dump))


def _fetch_pages(
    spark: SparkSession, dump: str, index: str, requests: str, output: str
) -> None:
    """Save the records of the pages listed in a Parquet table, using an index that is built on first use."""
    if not exists(spark, f"{index}/{SUCCESS_MARKER}"):
        dump_files.write_dump_index(spark, dump, index)
    _save_result(
        spark,
        output,
        lambda: dump_files.fetch_pages(dump, index, spark.read.parquet(requests)),
    )


def _count_templates(spark: SparkSession, dump: str, output: str) -> None:
    """Save the call count and distinct page count for each template."""
    _save_result(spark, output, lambda: dump_files.count_template_usage(spark, dump))


def _cut_records(
    spark: SparkSession, dump: str, output: str, start_tag: str, end_tag: str
) -> None:
    """Save every span of a dump between two literal tags."""
    _save_result(
        spark, output, lambda: scan_tagged_records(spark, dump, start_tag, end_tag)
    )


def _query(
    spark: SparkSession, query: str, tables: str, output: str, keep: str | None = None
) -> None:
    """Run a built-in query on a directory of tables and save its result."""
    _save_result(
        spark,
        output,
        lambda: QUERIES[query](spark, tables, **({"output": keep} if keep else {})),
    )


def _stream(
    spark: SparkSession,
    stream: str,
    arrivals: str,
    store: str,
    tables: str = "",
    **pace: int | str,
) -> None:
    """Run a streaming job to update its tables from new input files."""
    job_class, static_table_names = STREAMS[stream]
    static_dfs = (read_table(spark, tables, name) for name in static_table_names)
    job_class(spark, store, *static_dfs).start(arrivals, **pace).awaitTermination()


_COMMANDS = {
    "rank-dump": (
        dumps.dump_to_rank_reports,
        "dump output --report-at --damping --report-factor",
    ),
    "inlinks": (dumps.dump_to_inlink_lists, "dump output"),
    "transpose": (link_lists.inlinks_to_outlink_lists, "inlinks output"),
    "count": (link_lists.count_pages, "outlinks output"),
    "init": (rank_states.init_rank_state, "outlinks output count"),
    "advance": (rank_states.advance_rank_state, "state output count --damping"),
    "report": (rank_states.report_rank_state, "state output count --report-factor"),
    "run": (rank_states.start_rank_run, "outlinks run --iterations --damping"),
    "resume": (
        rank_states.resume_rank_run,
        "run --iterations --damping --report-factor",
    ),
    "release": (releases.publish_release, "state output --report-factor"),
    "edges": (link_lists.explode_adjacency, "outlinks output"),
    "load-dump": (dumps.load_dump, "dump table"),
    "audit-dump": (_audit_dump, "dump output --strict"),
    "index-dump": (_index_dump, "dump output"),
    "fetch-pages": (_fetch_pages, "dump index requests output"),
    "repack-dump": (dump_files.repack_dump, "dump output --files --compression"),
    "templates": (_count_templates, "dump output"),
    "cut-records": (_cut_records, "dump output start_tag end_tag"),
    "query": (_query, "query tables output --keep"),
    "stream": (_stream, "stream arrivals store --tables --every --files-per-batch"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="linkloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    arg_specs = {
        **_OPTIONS,
        "query": {"choices": QUERIES},
        "stream": {"choices": STREAMS},
    }
    for name, (job, arg_names) in _COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **arg_specs.get(arg_name, {"type": _text}))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exit with status 2 on invalid arguments, before starting Spark."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    if (
        "stream" in options
        and STREAMS[options["stream"]][1]
        and "tables" not in options
    ):
        parser.error(f"the stream {options['stream']} needs --tables")
    if (
        "keep" in options
        and "output" not in inspect.signature(QUERIES[options["query"]]).parameters
    ):
        parser.error(f"the query {options['query']} stores no tables to --keep")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("linkloom").setLevel(logging.INFO)
    options.pop("job")(build_session(), **options)
