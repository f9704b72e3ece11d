"""Low-cost approximate aggregations over the raw link and score tables, using bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.names import extract_namespace
from linkloom.plans.lineage import materialize_with_size, checkpoint_with_metrics
from linkloom.plans.skew import lookup_join


def estimate_distinct_sources(links: DataFrame, precision: int = 13) -> DataFrame:
    """Return (dst, linkers), a HyperLogLog estimate of distinct sources per target, with about 1% error by default.

    These sketches stay small and exact for the many targets with few sources, unlike the fixed-size
    buffers of `approx_count_distinct`.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("src", precision))
    return (
        links.filter("src != '' AND dst != ''")
        .groupBy("dst")
        .agg(estimate.alias("linkers"))
    )


def find_heavy_hitters(links: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return (dst, links) for every target that receives at least 1/`inverse_support` of all links.

    A frequent-items sketch yields at most 2 * `inverse_support` candidates with no false negatives. A second
    scan computes per-target counts only for these, so the long tail is never shuffled.
    """
    targets = links.select("dst").filter("dst != ''")
    sketch = targets.freqItems(["dst"], 1 / (2 * inverse_support))
    candidates = materialize_with_size(
        sketch.selectExpr("explode(dst_freqItems) AS dst", "true AS candidate")
    )
    counts, metrics = checkpoint_with_metrics(
        lookup_join(targets, candidates, "dst", "left")
        .groupBy(F.expr("if(candidate, dst, NULL) AS dst"))
        .agg(F.count("*").alias("links")),
        F.expr("coalesce(sum(links), 0) AS total"),
    )
    return counts.filter(
        f"dst IS NOT NULL AND links * {inverse_support} >= {metrics['total']}"
    )


def estimate_rank_quantiles(
    scores: DataFrame,
    per_mille: Sequence[int] = (500, 900, 990, 999),
    accuracy: int = 10_000,
) -> DataFrame:
    """Return (namespace, per_mille, quantile_rank), each off by at most 1/`accuracy` of the namespace's rows."""
    quantiles = F.percentile_approx(
        "old_rank", [value / 1000 for value in per_mille], accuracy
    )
    stack_args = ", ".join(
        f"{value}, quantiles[{index}]" for index, value in enumerate(per_mille)
    )
    return (
        scores.groupBy(extract_namespace("page").alias("namespace"))
        .agg(quantiles.alias("quantiles"))
        .selectExpr(
            "namespace",
            f"stack({len(per_mille)}, {stack_args}) AS (per_mille, quantile_rank)",
        )
    )
