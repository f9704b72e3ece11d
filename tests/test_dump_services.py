"""Tests for page fetching, repacking, template counts and releases. The dumps and corrupt files are synthetic."""

import re
from collections import Counter
from pathlib import Path
from zlib import crc32

import pytest
from pyspark.errors import PySparkException

from linkloom.jobs import dump_files, releases
from tests.helpers import (
    collect_by_key,
    frame,
    read_output_lines,
    list_part_files,
    collect_sorted_rows,
    write_files,
)


def page(title, body=""):
    return f"<page><title>{title}</title><text>{body}</text></page>"


FILES = {
    "a b+%.xml": f"﻿{{{{ outside }}}}{page('Hot', 'é {{Cite|x}} {{{a}}}')}\n{page('Cold', '{{}} {{ |x}}')}\n",
    "b.xml.gz": f"﻿{page('', '{{Cite}}')}{page('Hot', 'x' * 9000 + '{{ two\r\nlines }}')}{page('Hot', '{{Cite}}')}\n",
    "c.xml.bz2": "".join(page(f"P{i}", "{{Cite}}" * (i % 2)) for i in range(40))
    + "<page>{{cut\n",
}
RECORDS = [
    (name, match.start(), match.group().decode())
    for name, text in FILES.items()
    for match in re.finditer(rb"(?s)<page>.*?</page>", text.encode())
]


@pytest.fixture
def dump(tmp_path):
    return write_files(tmp_path / "dump", FILES)


def test_fetch_pages_reads_by_offset_and_rejects_stale_index(spark, dump, tmp_path):
    index_path = f"{tmp_path}/index"
    requests_df = frame(
        spark, zip(["Hot", "Hot", "P7", "hot", "", None]), "page string"
    )
    dump_files.write_dump_index(spark, dump, index_path)
    expected = [
        (title, occurrence, *record)
        for title in ("Hot", "P7")
        for occurrence, record in enumerate(
            (record for record in RECORDS if f">{title}<" in record[2]), 1
        )
    ]
    fetched_df = dump_files.fetch_pages(dump, index_path, requests_df).drop(
        "byte_length"
    )
    assert collect_sorted_rows(fetched_df) == [*expected, ("hot", 0, None, None, None)]

    shifted_dump = write_files(
        tmp_path / "shifted", {name: f"x{text}" for name, text in FILES.items()}
    )
    with pytest.raises(PySparkException, match="does not match"):
        dump_files.fetch_pages(shifted_dump, index_path, requests_df).collect()


def test_repack_preserves_record_order_and_balances_file_sizes(spark, dump, tmp_path):
    assert dump_files.repack_dump(
        spark, dump, f"{tmp_path}/even", files=12, compression="bzip2"
    ) == ["c.xml.bz2"]
    repacked = collect_sorted_rows(
        dump_files.read_numbered_records(spark, f"{tmp_path}/even")
    )
    file_sizes = Counter()
    assert [(position, record) for position, _, record in repacked] == list(
        enumerate((row[2] for row in RECORDS), 1)
    )
    for _, name, record in repacked:
        file_sizes[name] += len(record.encode())
    assert len(file_sizes) > 2 and sorted(file_sizes.values())[
        -2
    ] <= file_sizes.total() / 12 + len(RECORDS[-1][2])


def test_template_calls_are_attributed_to_the_page_where_they_start(spark, dump):
    usage = collect_by_key(dump_files.count_template_usage(spark, dump))
    assert usage == {
        "outside": (1, 0),
        "Cite": (23, 21),
        "{a": (1, 1),
        "two__lines": (1, 1),
    }


def test_release_is_published_atomically_and_verification_detects_corruption(
    spark, tmp_path, monkeypatch
):
    state_dir = write_files(
        tmp_path / "state",
        {"part": "a, 0.50\tb\té\na, 0.50\tb\nb, 9.0E-1\t\nc, 0.1\t\nbad\n"},
    )
    output_dir = f"{tmp_path}/releases"
    first_release = releases.publish_release(
        spark, state_dir, output_dir, report_factor=1
    )
    with monkeypatch.context() as patch, pytest.raises(NameError):
        patch.delattr(releases, "_file_totals")
        releases.publish_release(spark, state_dir, output_dir)
    assert releases.get_latest_release(spark, output_dir) == first_release

    expected = {
        "outlink": ["a\tb\té", "b\t", "c\t"],
        "n": ["N=\t3"],
        "report": ["b\t9.0E-1", "a\t0.50"],
    }
    assert read_output_lines(f"{first_release}/report") == expected["report"]
    assert collect_by_key(releases.verify_release(spark, first_release)) == {
        name: (
            len(lines),
            len("".join(lines).encode()) + len(lines),
            sum(crc32(line.encode()) for line in lines),
        )
        for name, lines in expected.items()
    }

    latest_release = releases.publish_release(spark, state_dir, output_dir)
    assert releases.get_latest_release(spark, output_dir) == latest_release
    assert collect_by_key(releases.verify_release(spark, latest_release))["report"] == (
        0,
        0,
        0,
    )
    (Path(latest_release) / "outlink/part-extra").write_bytes(
        list_part_files(f"{latest_release}/outlink")[0].read_bytes()
    )
    with pytest.raises(releases.CorruptReleaseError, match="part-extra"):
        releases.verify_release(spark, latest_release)
