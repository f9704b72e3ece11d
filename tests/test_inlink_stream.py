"""The in-link count stream stores link pairs as IDs that remain stable across restarts."""

import pyarrow.parquet as pq

from linkloom.sources.tables import SCHEMAS
from linkloom.streaming.links import InlinkCountStream
from tests.helpers import make_arrow_table, frame, collect_sorted_rows


def test_link_pair_ids_are_stable_after_restart_with_different_titles(spark, tmp_path):
    (input_dir := tmp_path / "arrivals").mkdir()

    def ingest_batch(titles, links):
        rows = [(src, dst, None) for src, dst in links]
        pq.write_table(
            make_arrow_table(rows, SCHEMAS["page_links"]),
            input_dir / f"{titles}.parquet",
        )
        job = InlinkCountStream(
            spark, f"{tmp_path}/store", frame(spark, zip(titles), "page string")
        )
        job.catch_up(str(input_dir))
        return job

    ingest_batch("bcd", ["bc", "bc", "dc", "ac"])
    job = ingest_batch("cab", ["bc", "ac", "dc", "ca"])
    assert collect_sorted_rows(job.result()) == [("a", 1, 1, None), ("c", 5, 3, None)]
    assert job.pairs.read().dtypes == [("src", "bigint"), ("dst", "bigint")]
    assert job.pairs.read().count() == 4
