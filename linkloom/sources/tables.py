"""Input table schemas and I/O helpers. Each input table is stored as `<folder>/<name>.parquet`."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.plans.actions import run_concurrently
from linkloom.sources.folders import publishing, writer_without_success_marker

_LINES_SCHEMA = "line_id bigint, line_text string"

SCHEMAS = {
    "dump_blocks": "file_name string, block_no bigint, block_text string",
    "dump_records": "record_id bigint, record_xml string",
    "page_edits": (
        "edit_id bigint, title string, edit_kind string, body string, editor string, "
        "edited_at timestamp, received_at timestamp"
    ),
    "inlink_lines": _LINES_SCHEMA,
    "outlink_lines": _LINES_SCHEMA,
    "state_lines": _LINES_SCHEMA,
    "page_titles": "page_id bigint, page string",
    "page_links": "src string, dst string, added_at timestamp",
    "prior_ranks": "page string, old_rank double",
    "page_labels": "page string, topic string, is_spam boolean, held_out boolean",
    "topic_portals": "topic string, page string",
    "page_requests": "request_id bigint, page string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_parquet(spark: SparkSession, schema: str, paths: list[str]) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if `paths` is empty."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths)


def publish_tables(output_path: str, **tables: DataFrame) -> None:
    """Write each table as Parquet to `<output_path>/<name>`, then commit them all with a single success marker."""
    spark = next(iter(tables.values())).sparkSession
    with publishing(spark, output_path):
        run_concurrently(
            spark,
            *(
                partial(
                    writer_without_success_marker(table).parquet,
                    f"{output_path}/{name}",
                )
                for name, table in tables.items()
            ),
        )


def build_metrics_table(spark: SparkSession, **metrics: float | None) -> DataFrame:
    """Build a (figure, value) DataFrame of job metrics to store alongside the job's result."""
    metric_structs = (
        F.struct(F.lit(name), F.lit(value).cast("double"))
        for name, value in metrics.items()
    )
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.array(*metric_structs)))
        .toDF("figure", "value")
    )
