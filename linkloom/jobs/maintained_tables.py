"""Persistent tables of each page's link targets and score, updated in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators.edits import (
    get_latest_edits,
    collect_page_targets,
    parse_edits,
    get_untitled_edits,
)
from linkloom.operators.graph import Graph
from linkloom.operators.rank_variants import rank_from_scores
from linkloom.plans.actions import run_concurrently
from linkloom.plans.lineage import checkpoint, materialize_with_size
from linkloom.sources.tables import SCHEMAS
from linkloom.sources.versioned import VersionedTable


class TargetTable:
    """Each page's current link targets, with the edit that set them.

    Deleted pages are kept as tombstones marked `deleted`, so that a late-arriving older edit cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "page string, edit_id bigint, edited_at timestamp, deleted boolean, targets array<string>"
        self.pages = VersionedTable(spark, f"{path}/pages", schema, key=("page",))
        self.quarantine = VersionedTable(
            spark, f"{path}/quarantine", SCHEMAS["page_edits"], key=("edit_id",)
        )

    def load_dump(self, records_df: DataFrame) -> None:
        """Initialize the table from a dump."""
        if self.pages.next_version():
            raise FileExistsError(
                f"the table at {self.pages.path} has been started already"
            )
        edit_defaults = ("NULL AS edit_id", "NULL AS edited_at", "false AS deleted")
        self.pages.replace(
            0, collect_page_targets(records_df).selectExpr("*", *edit_defaults)
        )

    def apply(self, edits_df: DataFrame, version: int | None = None) -> None:
        """Upsert a batch of edits. Only edits newer than the stored row are written, so replays are idempotent."""
        version = self.pages.next_version() if version is None else version
        latest_edits = materialize_with_size(get_latest_edits(parse_edits(edits_df)))
        stored_df = self.pages.read(
            before=version, matching=latest_edits.project("page")
        )
        stored_revisions_df = stored_df.selectExpr(
            "page", "struct(edited_at, edit_id) AS stored"
        )
        is_newer = "stored.edit_id IS NULL OR struct(edited_at, edit_id) > stored"
        upserts_df = latest_edits.frame.join(
            stored_revisions_df, "page", "left"
        ).filter(is_newer)
        run_concurrently(
            self.pages.spark,
            lambda: self.pages.write(version, upserts_df),
            lambda: self.quarantine.write(
                self.quarantine.next_version(), get_untitled_edits(edits_df)
            ),
        )


class ScoreTable:
    """One stored score per page, as (page, old_rank)."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.scores = VersionedTable(
            spark, path, "page string, old_rank double", key=("page",)
        )

    def load(self, scores_df: DataFrame) -> None:
        """Atomically overwrite the table with `scores_df`. Readers never see a partial update."""
        self.scores.replace(self.scores.next_version(), scores_df)

    def refresh(self, graph: Graph) -> DataFrame:
        """Rank `graph` starting from the stored scores and save the result. Return (page, change, old_rank, rank)."""
        stored_df = self.scores.read()
        changes_df = checkpoint(
            stored_df.join(
                rank_from_scores(graph, stored_df).select("page", "rank"),
                "page",
                "full",
            ).selectExpr(
                "page",
                "CASE WHEN rank IS NULL THEN 'delete' WHEN old_rank IS NULL THEN 'insert' ELSE 'update' END AS change",
                "old_rank",
                "rank",
            )
        )
        self.load(
            changes_df.filter("change != 'delete'").selectExpr(
                "page", "rank AS old_rank"
            )
        )
        return changes_df
