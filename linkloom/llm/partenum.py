"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006), and the Spark job that finds shared signatures.

Sets are grouped into bands by size. Within a band, a Jaccard threshold bounds the Hamming distance
between two similar sets. The domain is split into enough parts that some part has at most one
difference, and each part is split into subparts. A signature hashes a set's elements in a subset of
one part's subparts. All subsets that omit one subpart are enumerated, so one of them excludes the
difference, and the two sets share that signature.

The scheme uses more parts than required, so similar sets share several signatures. Each set can therefore
prune its most frequent ones, which come from boilerplate and empty subparts, without missing a match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from linkloom.llm.batches import rebatch_by_bytes, runs
from linkloom.llm.shingles import GOLDEN_GAMMA, mix64, build_shingle_sets
from linkloom.llm.storage import store

_SUBPARTS = 3
_SUBSETS = np.array(list(combinations(range(_SUBPARTS), _SUBPARTS - 1)))

_FIRST_BAND_MAX_SIZE = 16
_BAND_RATIO = Fraction(3, 2)
# Short texts get relatively more spare parts, as boilerplate makes up more of them.
_SPARE_PART_SHARE = 8
_SPARE_PARTS = 12

_BUNDLE_SCHEMA = "route long, high array<int>, low array<int>, doc_id array<long>"
_POSTINGS_PER_RANGE = 1 << 19
_SIGN_RUN_BYTES = 3 << 20


@dataclass(frozen=True)
class SizeBand:
    """A size bucket and its part count, for sets of up to `largest` elements that fit no smaller band."""

    number: int
    largest: int
    parts: int


class PartEnum:
    """The signature scheme for one Jaccard threshold."""

    def __init__(self, similarity: Fraction) -> None:
        self._above = similarity.numerator
        self._below = similarity.denominator
        self.bands: list[SizeBand] = []
        max_size = _FIRST_BAND_MAX_SIZE
        while max_size * similarity < 1 << 40:
            min_parts = self._most_differences(max_size, max_size) // 2 + 1
            self.bands.append(
                SizeBand(
                    len(self.bands),
                    max_size,
                    min_parts + min_parts // _SPARE_PART_SHARE + _SPARE_PARTS,
                )
            )
            max_size = math.ceil(max_size * max(_BAND_RATIO, 1 / similarity))

    def expected_signatures(self, num_sets: int, num_elements: int) -> int:
        """Estimate the signature count from the number of sets and their total size, erring on the high side."""
        return len(_SUBSETS) * (
            3 * self._most_differences(num_elements, num_elements) // 2
            + 2 * _SPARE_PARTS * num_sets
        )

    def sign(self, elements: np.ndarray) -> Iterator[tuple[int, np.ndarray, int]]:
        """Yield (band, signatures, spare) for a sorted hash set, in its band and that of its largest possible match.

        Two similar sets are compared in the larger set's band. They still share a signature there after each
        has dropped its last `spare` signatures, provided both use the same ordering.
        """
        size = len(elements)
        max_match_size = size * self._below // self._above
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(elements, out=prefix_sums[1:])
        for band in (band for band in self.bands if band.largest >= size):
            num_subparts = band.parts * _SUBPARTS
            offsets = np.searchsorted(
                elements,
                np.arange(num_subparts + 1, dtype=np.uint64)
                * ((1 << 64) // num_subparts),
            )
            offsets[-1] = size
            projections = (
                np.diff(prefix_sums[offsets])
                .reshape(-1, _SUBPARTS)[:, _SUBSETS]
                .sum(axis=2)
                .ravel()
            )
            projection_ids = np.arange(
                band.number << 40,
                (band.number << 40) + len(projections),
                dtype=np.uint64,
            )
            signatures = mix64(projections + projection_ids * GOLDEN_GAMMA)

            max_distance = self._most_differences(
                size, min(band.largest, max_match_size)
            )
            spare = _min_shared_signatures(band.parts, max_distance) - 1
            # Empty projections sort last for every set, so they can be pruned without counting frequencies.
            pruned_indices = np.flatnonzero(projections == 0)[:spare]
            yield band.number, np.delete(signatures, pruned_indices), spare - len(
                pruned_indices
            )
            if band.largest >= max_match_size:
                break

    def _most_differences(self, size: int, other_size: int) -> int:
        return (
            (size + other_size)
            * (self._below - self._above)
            // (self._below + self._above)
        )


def find_shared_signatures(
    texts: DataFrame, shingle_words: int, scheme: PartEnum, expected_count: int
) -> tuple[DataFrame, DataFrame]:
    """Find the signatures that occur more than once across (doc_id, text) rows.

    Returns their (signature, doc_id, band) postings and every set's pruning budget as (doc_id, band, spare).
    A set belongs to at most two adjacent bands, so `band` stores only the parity, 0 or 1.

    Nearly all of the roughly `expected_count` signatures are unique, so they are shuffled in arrays, one per
    value range, and filtered on both sides of the shuffle. To avoid skew from hot keys, a signature that
    repeats within a batch sends only a marker to its range, while its postings are routed separately.
    """
    num_ranges = math.ceil(max(expected_count, 1) / _POSTINGS_PER_RANGE)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in rebatch_by_bytes(batches, _SIGN_RUN_BYTES):
            postings, prune_budgets = _build_postings(
                run, shingle_words, scheme, num_ranges
            )
            repeated, distinct = _split_repeated_postings(postings)
            yield _bundle_postings(distinct, distinct["signature"].to_numpy() >> 32)
            # Rows with a negative route bypass the post-shuffle filter.
            passthrough = pa.concat_batches([repeated, prune_budgets])
            passthrough_route = ~(
                mix64(run["doc_id"][:1].to_numpy().view(np.uint64)) % num_ranges
            ).view(np.int64)
            yield _bundle_postings(
                passthrough, passthrough_route.repeat(len(passthrough))
            )

    def filter_postings(
        route: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            _unbundle_postings(batches)
            if route[0].as_py() < 0
            else _filter_repeated_postings(_unbundle_postings(batches))
        )

    result = store(
        texts.mapInArrow(emit_postings, _BUNDLE_SCHEMA)
        .groupBy("route")
        .applyInArrow(filter_postings, "signature long, doc_id long")
    )
    return (
        result.filter("signature >= 0").selectExpr(
            "signature", "doc_id", "signature % 2 AS band"
        ),
        result.filter("signature < 0").selectExpr(
            "doc_id", "~signature % 2 AS band", "~signature DIV 2 AS spare"
        ),
    )


def _min_shared_signatures(num_parts: int, distance: int) -> int:
    """Return the fewest signatures shared at a Hamming distance. The worst case spreads differences evenly over parts."""
    diffs_per_part, remainder = divmod(distance, num_parts)
    shared_per_part = [
        math.comb(max(_SUBPARTS - diffs, 0), _SUBSETS.shape[1])
        for diffs in (diffs_per_part, diffs_per_part + 1)
    ]
    return (num_parts - remainder) * shared_per_part[0] + remainder * shared_per_part[1]


def _build_postings(
    run: pa.RecordBatch, shingle_words: int, scheme: PartEnum, num_ranges: int
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Build (signature, doc_id) postings, and one row per set and band encoding `spare` as a negative signature.

    The lowest bit holds the band parity. Signatures are truncated to 32 bits within their range, since a
    hash collision only costs an extra comparison.
    """
    signature_rows = (
        (doc_id, band % 2, signatures, spare)
        for doc_id, elements in zip(
            run["doc_id"].to_pylist(),
            build_shingle_sets(run["text"], shingle_words),
            strict=True,
        )
        for band, signatures, spare in scheme.sign(elements)
    )
    doc_ids, bands, signatures, spare_counts = zip(*signature_rows, strict=True)
    counts = [len(values) for values in signatures]
    truncated = (np.concatenate(signatures) % (num_ranges << 31)).view(np.int64)
    return (
        pa.record_batch(
            {
                "signature": 2 * truncated + np.repeat(bands, counts),
                "doc_id": np.repeat(doc_ids, counts),
            }
        ),
        pa.record_batch(
            {
                "signature": ~(2 * np.array(spare_counts) + bands),
                "doc_id": np.array(doc_ids),
            }
        ),
    )


def _filter_repeated_postings(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the postings whose signature repeats. Memory scales with distinct signatures rather than postings."""
    buffer, num_rows = [], 0
    for postings in batches:
        if num_rows > _POSTINGS_PER_RANGE:
            repeated, distinct = _split_repeated_postings(pa.concat_batches(buffer))
            yield repeated
            buffer, num_rows = [distinct], 0
        buffer.append(postings)
        num_rows += len(postings)
    yield _split_repeated_postings(pa.concat_batches(buffer))[0]


def _split_repeated_postings(
    postings: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the postings whose signature repeats, and a batch deduplicated by signature.

    In the deduplicated batch, a marker row with a null `doc_id` represents each repeated signature.
    """
    signatures = postings["signature"].to_numpy()
    doc_ids = postings["doc_id"]
    order = np.argsort(signatures)
    duplicate_indices = np.flatnonzero(np.diff(signatures[order]) == 0)
    has_next, has_previous = np.zeros((2, len(order)), bool)
    has_next[order[duplicate_indices]] = True
    has_previous[order[duplicate_indices + 1]] = True
    marked = pa.record_batch(
        {"signature": signatures, "doc_id": pc.if_else(has_next, None, doc_ids)}
    )
    return postings.filter(has_next | has_previous).drop_null(), marked.filter(
        ~has_previous
    )


def _bundle_postings(postings: pa.RecordBatch, routes: np.ndarray) -> pa.RecordBatch:
    """Group postings into one row of arrays per route. The high 32 bits are constant per range and compress well."""
    order = pc.sort_indices(routes)
    routes, postings = routes[order.to_numpy()], postings.take(order)
    route_starts = np.flatnonzero(np.diff(routes, prepend=routes[:1] - 1))
    signatures = postings["signature"].to_numpy()
    columns = (
        (signatures >> 32).astype(np.int32),
        signatures.astype(np.int32),
        postings["doc_id"],
    )
    arrays = (
        pa.ListArray.from_arrays(np.append(route_starts, len(routes)), column)
        for column in columns
    )
    return pa.record_batch(
        [routes[route_starts], *arrays], ["route", "high", "low", "doc_id"]
    )


def _unbundle_postings(bundles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bundles:
        for row_slice in runs(
            pc.list_value_length(batch["low"]).to_numpy(), _POSTINGS_PER_RANGE
        ):
            high, low, doc_ids = (
                batch[name][row_slice].flatten() for name in ("high", "low", "doc_id")
            )
            signatures = high.to_numpy().astype(np.int64) << 32 | low.to_numpy().view(
                np.uint32
            )
            yield pa.record_batch({"signature": signatures, "doc_id": doc_ids})
