"""Streaming jobs for the page edit feed, which may contain late, out-of-order or duplicate events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.lines import TAB
from linkloom.jobs.maintained_tables import TargetTable
from linkloom.operators.edits import (
    BURST_GAP,
    sessionize_edits,
    get_latest_edits,
    compute_link_changes,
    microseconds,
    parse_edits,
)
from linkloom.operators.extraction import explode_links, extract_link_targets
from linkloom.plans.lineage import (
    SizedFrame,
    checkpoint,
    materialize_with_size,
    checkpoint_with_metrics,
)
from linkloom.plans.skew import lookup_join
from linkloom.sources.tables import SCHEMAS
from linkloom.streaming.base import StreamJob


def _earliest_edit_per_page(edits: DataFrame) -> SizedFrame:
    """Return (page, since), where `since` is the page's earliest edit time in `edits`."""
    return materialize_with_size(
        edits.groupBy("page").agg(F.min("edited_at").alias("since"))
    )


class CurrentOutlinkStream(StreamJob):
    """Maintain the current link targets of each edited page."""

    input_table = "page_edits"

    def __init__(self, spark: SparkSession, store: str) -> None:
        super().__init__(spark, store)
        self.targets = TargetTable(spark, store)

    def apply(self, batch: DataFrame, version: int) -> None:
        self.targets.apply(batch, version)

    def result(self) -> DataFrame:
        """Return (page, edit_id, edited_at, deleted, targets) for each page's latest edit, with tab-separated targets."""
        return self.targets.pages.read().withColumn(
            "targets", F.concat_ws(TAB, "targets")
        )


class LinkChangeStream(StreamJob):
    """Maintain a changelog of the links each edit adds and removes, using the dump in `records` as the baseline.

    A late edit changes the diff of the edit that follows it, so each page's history is recomputed
    from its earliest new edit onward and stale changelog rows are corrected.
    """

    input_table = "page_edits"

    def __init__(self, spark: SparkSession, store: str, records: DataFrame) -> None:
        super().__init__(spark, store)
        edit_schema = "page string, edit_id bigint, edited_at timestamp"
        self.edits = self.table(
            "edits", f"{edit_schema}, targets array<string>", cluster_by="page"
        )
        self.log = self.table(
            "log",
            f"{edit_schema}, target string, change string",
            "page",
            "edit_id",
            "target",
        )
        self.dump = self.table("dump", "page string, target string", cluster_by="page")
        if not self.dump.next_version():
            self.dump.write(
                0,
                explode_links(extract_link_targets(records))
                .distinct()
                .toDF("page", "target"),
            )

    def apply(self, batch: DataFrame, version: int) -> None:
        new_edits = parse_edits(batch)
        self.edits.write(version, new_edits)
        affected_pages = _earliest_edit_per_page(new_edits)
        history = lookup_join(
            self.edits.read(
                before=version + 1, matching=affected_pages.project("page")
            ),
            affected_pages,
            "page",
        )

        previous_edits = checkpoint(
            get_latest_edits(history.filter("edited_at < since"))
        )
        first_edit_pages = materialize_with_size(
            affected_pages.frame.select("page").join(
                previous_edits, "page", "left_anti"
            )
        )
        baseline_links = self.dump.read(matching=first_edit_pages).union(
            previous_edits.selectExpr("page", "explode(targets)")
        )
        changes = checkpoint(
            compute_link_changes(
                history.filter("edited_at >= since").dropDuplicates(["edit_id"]),
                baseline_links,
            )
        )

        stored_log = self.log.read(
            before=version, matching=affected_pages.project("page")
        )
        previous_changes = checkpoint(
            lookup_join(stored_log, affected_pages, "page").filter("edited_at >= since")
        )
        self.log.write(
            version,
            changes.join(
                previous_changes, ["edit_id", "target", "change"], "left_anti"
            ),
            deleted_keys=previous_changes.join(
                changes, ["edit_id", "target"], "left_anti"
            ),
        )

    def result(self) -> DataFrame:
        """Return (edit_id, target, page, change) for each target that an edit 'added' or 'removed'."""
        return self.log.read().select("edit_id", "target", "page", "change")


class TrendingTargetStream(StreamJob):
    """Track link targets referenced by multiple recently saved pages, over sliding windows.

    Edits received more than `allowed_lateness` after their event time are routed to the `late` table. Lateness
    is computed from each row's own timestamps, so the result does not depend on arrival order.
    """

    input_table = "page_edits"

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        length: timedelta = timedelta(hours=24),
        slide: timedelta = timedelta(hours=6),
        allowed_lateness: timedelta = timedelta(hours=24),
    ) -> None:
        super().__init__(spark, store)
        self.length, self.slide, self.lateness = map(
            microseconds, (length, slide, allowed_lateness)
        )
        self.saves = self.table(
            "saves",
            "edit_id bigint, page string, edited_at bigint, targets array<string>",
        )
        self.late = self.table("late", SCHEMAS["page_edits"], "edit_id")
        counts_schema = (
            "window_start timestamp, target string, pages bigint, edits bigint"
        )
        self.counts = self.table("counts", counts_schema, "window_start", "target")

    def apply(self, batch: DataFrame, version: int) -> None:
        saves = batch.filter("edit_kind != 'delete' AND title != ''")
        is_late = (
            F.unix_micros("received_at") - F.unix_micros("edited_at") > self.lateness
        )
        self.late.write(version, saves.filter(is_late).dropDuplicates(["edit_id"]))

        # Store timestamps as integers so that Parquet statistics can prune days outside the batch's time range.
        on_time_saves = parse_edits(saves.filter(~is_late)).withColumn(
            "edited_at", F.unix_micros("edited_at")
        )
        new_saves, time_range = checkpoint_with_metrics(
            on_time_saves,
            F.expr("min(edited_at) AS first"),
            F.expr("max(edited_at) AS last"),
        )
        if time_range["first"] is None:
            return
        self.saves.write(version, new_saves)

        affected_keys = materialize_with_size(
            self._mentions(new_saves).select("window_start", "target").distinct()
        )
        saves_in_range = self.saves.read(before=version + 1).filter(
            F.col("edited_at").between(
                time_range["first"] - self.length, time_range["last"] + self.length
            )
        )
        mentions = self._mentions(saves_in_range.dropDuplicates(["edit_id"]))
        counts = (
            lookup_join(
                mentions,
                affected_keys,
                ["window_start", "target"],
                "left_semi",
                keys_like=self._mentions(saves_in_range),
            )
            .groupBy("window_start", "target")
            .agg(F.count_distinct("page").alias("pages"), F.count("*").alias("edits"))
        )
        self.counts.write(version, counts.filter("pages > 1"))

    def result(self) -> DataFrame:
        """Return (window_start, target, pages, edits) for targets found in the edits of at least two pages."""
        return self.counts.read()

    def _mentions(self, saves: DataFrame) -> DataFrame:
        window = F.window(
            F.timestamp_micros("edited_at"),
            f"{self.length} microseconds",
            f"{self.slide} microseconds",
        )
        windowed = saves.select(window.start.alias("window_start"), "page", "targets")
        return windowed.selectExpr("window_start", "explode(targets) AS target", "page")


class EditBurstStream(StreamJob):
    """Sessionize each page's edits into bursts. A late edit may extend a burst or merge two bursts.

    Only the bursts that a batch can affect are recomputed from the stored edits.
    """

    input_table = "page_edits"

    def __init__(
        self, spark: SparkSession, store: str, gap: timedelta = BURST_GAP
    ) -> None:
        super().__init__(spark, store)
        self.gap = gap
        edit_schema = "page string, edit_id bigint, edited_at timestamp, editor string"
        self.edits = self.table("edits", edit_schema, cluster_by="page")
        stats_schema = "edits bigint, editors bigint, last_edit_id bigint"
        self.bursts = self.table(
            "bursts",
            f"page string, burst_start timestamp, burst_end timestamp, {stats_schema}",
            "page",
            "burst_start",
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        new_edits = parse_edits(batch)
        self.edits.write(version, new_edits)
        affected_pages = _earliest_edit_per_page(new_edits)

        stored_bursts = lookup_join(
            self.bursts.read(before=version, matching=affected_pages.project("page")),
            affected_pages,
            "page",
        )
        gap_micros = F.unix_micros("since") - F.unix_micros("burst_end")
        affected_bursts = checkpoint(
            stored_bursts.filter(gap_micros <= microseconds(self.gap))
        )
        recompute_from = _earliest_edit_per_page(
            affected_bursts.selectExpr("page", "burst_start AS edited_at").union(
                affected_pages.frame
            )
        )
        history = self.edits.read(
            before=version + 1, matching=recompute_from.project("page")
        )
        edits = lookup_join(history, recompute_from, "page").filter(
            "edited_at >= since"
        )

        bursts = checkpoint(sessionize_edits(edits.drop("since").distinct(), self.gap))
        self.bursts.write(
            version,
            bursts,
            affected_bursts.join(bursts, list(self.bursts.key), "left_anti"),
        )

    def result(self) -> DataFrame:
        """Return (page, burst_start, burst_end, edits, editors, last_edit_id) for every stored burst."""
        return self.bursts.read()
