"""Hash-based pseudorandom numbers that are deterministic across reruns and task retries."""

from __future__ import annotations


def uniform_sql(*seeds: str) -> str:
    """Return SQL for a uniform value in the open interval (0, 1) that depends only on the `seeds` expressions."""
    return f"((shiftrightunsigned(xxhash64({', '.join(seeds)}), 12) + 0.5D) / {2**52}D)"
