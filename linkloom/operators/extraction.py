"""Extract pages, link mentions and links from dump records (record_id, record_xml)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions import markup
from linkloom.functions.names import normalize_title
from linkloom.operators.graph import Graph, assign_page_ids, materialize_pages
from linkloom.plans.lineage import SizedFrame, checkpoint
from linkloom.plans.loops import union_all
from linkloom.plans.skew import lookup_join


def extract_page_name(record: Column | str = "record_xml") -> Column:
    """Return a record's normalized page name, or null if the record is null or untitled."""
    return normalize_title(markup.title(record))


def link_fields(record: Column | str = "record_xml") -> dict[str, Column]:
    """Return the columns needed to build the link graph: a record's `page` and its distinct `targets`."""
    return {
        "page": extract_page_name(record),
        "targets": markup.distinct_targets(markup.body(record)),
    }


def page_fields(records: DataFrame) -> DataFrame:
    """Parse each titled record into (record_id, title, page, body)."""
    return (
        records.select(
            "record_id",
            markup.title("record_xml").alias("title"),
            markup.body("record_xml").alias("body"),
        )
        .filter("title != ''")
        .select("record_id", "title", normalize_title("title").alias("page"), "body")
    )


def untitled_records(records: DataFrame) -> DataFrame:
    """Return the records that have no page name, with a `reason` column."""
    reason = F.when(F.isnull("record_xml"), "null").otherwise("untitled")
    return records.filter(extract_page_name().isNull()).withColumn("reason", reason)


def extract_link_targets(records: DataFrame, **derived_columns: Column) -> DataFrame:
    """Return (record_id, page, targets) for each titled record, plus any columns derived from its `body`.

    The result feeds both pages and links, so it is checkpointed to avoid parsing the markup twice.
    """
    columns = {"targets": markup.distinct_targets("body"), **derived_columns}
    return checkpoint(page_fields(records).withColumns(columns).drop("title", "body"))


def explode_links(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode `targets` into (src, dst) rows, including targets that are not existing pages."""
    return parsed.selectExpr(*extra_columns, "page AS src", "explode(targets) AS dst")


def build_graph(parsed: DataFrame) -> Graph:
    """Build a graph for ranking from materialized (page, targets) rows.

    Multiple rows for a page can produce parallel edges. Links also carry their endpoint names as
    `src_page` and `dst_page`.
    """
    vertices = assign_page_ids(parsed, ordered=False)
    # Join before exploding so that source ids are looked up once per row rather than once per link.
    links = lookup_join(parsed, vertices, "page").selectExpr(
        "id AS src", "page", "explode(targets) AS dst"
    )
    encoded = lookup_join(
        links,
        vertices.project("page AS dst", "id"),
        "dst",
        keys_like=explode_links(parsed),
    )
    return Graph(
        vertices,
        encoded.selectExpr("src", "id AS dst", "page AS src_page", "dst AS dst_page"),
        ordered=False,
    )


def build_edges(parsed: DataFrame, pages: SizedFrame | None = None) -> DataFrame:
    """Return (src, dst) links to existing pages from materialized (page, targets) rows.

    Pass the result of `materialize_pages` as `pages`, if available, to avoid recomputing it.
    """
    targets = (pages or materialize_pages(parsed)).project("page AS dst")
    return lookup_join(explode_links(parsed), targets, "dst", "left_semi").select(
        "src", "dst"
    )


def link_mentions(records: DataFrame) -> DataFrame:
    """Return every link mention with its target. `counted` flags a record's first mention of each target.

    Mentions are sorted by target within each record's row, so no shuffle is needed.
    """
    sorted_mentions_expr = (
        "sort_array(arrays_zip(target, sequence(1, size(mention)), mention))"
    )
    return (
        page_fields(records)
        .select("record_id", "page", markup.extract_wikilinks("body").alias("mention"))
        .withColumn("target", markup.parse_link_targets("mention"))
        .selectExpr(
            "record_id",
            "page",
            f"if(size(mention) > 0, {sorted_mentions_expr}, NULL) AS entry",
        )
        .selectExpr(
            "record_id",
            "page",
            "inline(arrays_zip(entry, slice(array_prepend(entry.target, ''), 1, size(entry)))) AS (entry, previous)",
        )
        .selectExpr(
            "record_id",
            "entry.`1` AS mention_no",
            "page",
            "entry.mention AS mention",
            "nullif(entry.target, '') AS target",
            "entry.target != previous AS counted",
        )
    )


def duplicate_titles(records: DataFrame) -> DataFrame:
    """Return pages that have multiple records, with counts of their distinct title spellings and bodies."""
    return (
        page_fields(records)
        .withColumn("digest", F.sha2("body", 256))
        .groupBy("page", "title", "digest")
        .agg(F.count("*").alias("records"), F.min("record_id").alias("record_id"))
        .groupBy("page")
        .agg(
            F.sum("records").alias("records"),
            F.count_distinct("title").alias("spellings"),
            F.count_distinct("digest").alias("bodies"),
            F.min("record_id").alias("first_record_id"),
        )
        .filter("records > 1")
    )


def aggregate_anchor_texts(records: DataFrame) -> DataFrame:
    """Aggregate inbound anchor texts into (page, anchor, mentions, linking_pages), excluding self-links."""
    parsed = checkpoint(
        page_fields(records).select(
            "page", markup.extract_wikilinks("body").alias("mentions")
        )
    )
    anchor_counts = (
        parsed.selectExpr("page AS src", "explode(mentions) AS mention")
        .select(
            "src",
            markup.parse_link_target("mention").alias("page"),
            markup.extract_anchor_text("mention").alias("anchor"),
        )
        .filter("page != src AND anchor != ''")
        .groupBy("page", "anchor")
        .agg(
            F.count("*").alias("mentions"),
            F.count_distinct("src").alias("linking_pages"),
        )
    )
    return lookup_join(
        checkpoint(anchor_counts), materialize_pages(parsed), "page", "left_semi"
    )


def build_funnel(records: DataFrame) -> DataFrame:
    """Return a single row with counts for each extraction stage and for dangling, orphan and isolated pages."""
    parsed = checkpoint(
        records.select(
            extract_page_name().alias("page"),
            markup.extract_wikilinks(markup.body("record_xml")).alias("mentions"),
        )
        .withColumn(
            "targets", F.array_remove(markup.parse_link_targets("mentions"), "")
        )
        .withColumns({"mentions": F.size("mentions"), "found": F.size("targets")})
        .withColumn("targets", F.array_distinct("targets"))
    )
    titled = parsed.filter("page IS NOT NULL")
    edge_counts = checkpoint(build_edges(titled).groupBy("src", "dst").count())
    page_roles = (
        edge_counts.selectExpr(
            "stack(2, src, true, false, dst, false, true) AS (page, sends, receives)"
        )
        .union(titled.selectExpr("page", "false", "false"))
        .groupBy("page")
        .agg(
            F.expr("NOT any(sends) AS dangling"), F.expr("NOT any(receives) AS orphan")
        )
    )
    stages = [
        (parsed, {"records": "1"}),
        (titled, {"titled": "1"}),
        (page_roles, {"pages": "1"}),
        (
            titled,
            {"mentions": "mentions", "targets": "found", "links": "size(targets)"},
        ),
        (
            edge_counts,
            {
                "edges": "count",
                "distinct_edges": "1",
                "self_links": "if(src = dst, count, 0)",
            },
        ),
        (
            page_roles,
            {
                "dangling": "dangling",
                "orphans": "orphan",
                "isolated": "dangling AND orphan",
            },
        ),
    ]
    subtotals = (
        df.selectExpr(
            *(f"sum(bigint({expr})) AS {name}" for name, expr in metrics.items())
        )
        for df, metrics in stages
    )
    combined = union_all(subtotals)
    return combined.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in combined.columns)
    )
