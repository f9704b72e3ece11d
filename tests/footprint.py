"""Random graph generation and disk usage assertions for resource usage tests."""

from __future__ import annotations

import os
import random
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from unittest import mock
from urllib.parse import urlparse

from pyspark import RDD
from pyspark.sql import SparkSession

from linkloom.plans.lineage import checkpoint_folder


def make_random_wiki(
    page_count: int, links_per_page: int
) -> tuple[list[str], list[tuple[str, str]]]:
    rng = random.Random(7)
    pages = [f"p{index:05}" for index in range(page_count)]
    return pages, [
        (page, rng.choice(pages)) for page in pages for _ in range(links_per_page)
    ]


def _file_sizes(spark: SparkSession) -> dict[str, int]:
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    sizes = {}
    for root_dir in (urlparse(checkpoint_folder(spark)).path, *local_dirs):
        for dirpath, _, filenames in os.walk(root_dir):
            for filename in filenames:
                with suppress(FileNotFoundError):
                    sizes[f"{dirpath}/{filename}"] = os.path.getsize(
                        f"{dirpath}/{filename}"
                    )
    return sizes


@contextmanager
def disk_limit(spark: SparkSession, most_bytes: int) -> Iterator[None]:
    """Fail if the shuffle files, checkpoints and temporary tables left by the block exceed `most_bytes`."""
    existing_files = _file_sizes(spark)
    yield
    used_bytes = sum(
        size for path, size in _file_sizes(spark).items() if path not in existing_files
    )
    assert used_bytes <= most_bytes, f"{used_bytes} bytes on disk"


@contextmanager
def peak_disk_limit(spark: SparkSession, most_bytes: int) -> Iterator[None]:
    """Fail if the block's disk usage exceeds `most_bytes` at the end of any iteration, before shuffle cleanup."""
    existing_files = _file_sizes(spark)
    usage_samples = []
    original_cleanup = RDD.cleanShuffleDependencies

    def measure_and_clean_up(messages_rdd: RDD) -> None:
        usage_samples.append(
            sum(
                size
                for path, size in _file_sizes(spark).items()
                if path not in existing_files
            )
        )
        original_cleanup(messages_rdd, blocking=True)

    with mock.patch.object(RDD, "cleanShuffleDependencies", measure_and_clean_up):
        yield
    assert max(usage_samples) <= most_bytes, f"{max(usage_samples)} bytes on disk"
