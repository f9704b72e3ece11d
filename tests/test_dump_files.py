"""Tests for splitting dump files into records. The corrupt files are synthetic test data."""

import random
import re

import pytest

from linkloom.jobs import dumps
from linkloom.plans.settings import session_settings
from linkloom.sources import pieces
from linkloom.sources.dumps import scan_dump, scan_tagged_records
from tests.helpers import collect_by_key, collect_sorted_rows, write_files

SUFFIXES = (".xml", ".xml.gz", ".xml.bz2")

TEXTS = {
    "wrapped": "<m>é<page>a</page></m>",
    "ends-with-tag": "<page>a</page><page>b</page>",
    "attribute": '<page id="1">a</page>\n',
    "nested": "<page>a<page>b</page>c</page>\n",
    "false-starts": "<<page>a</</pa</page>\r\n",
    "cut": "<m><page>a</page><page>b",
    "cut-in-tag": "<page>a</page",
    "nothing": "",
    "marked": "\ufeff<m><page>a</page></m>",
    "marked-ends-with-tag": "\ufeff<page>a</page><page>b</page>",
    "cut-after-mark": "\ufeff<page>a</page><page>b",
}


def find_expected_record_spans(files):
    return sorted(
        (name, match.start(), len(match.group()), match.group().decode())
        for name, text in files.items()
        for match in re.finditer(rb"(?s)<page>.*?</page>", text.encode())
    )


def scan_located_records(spark, dump_dir, **options):
    scan = scan_dump(spark, dump_dir, lambda record: {"record": record}, **options)
    return collect_sorted_rows(scan.located_records().drop("file_path"))


@pytest.fixture
def odd_files(tmp_path):
    files = {name + suffix: text for name, text in TEXTS.items() for suffix in SUFFIXES}
    return write_files(tmp_path, files), files


def test_records_and_offsets_match_across_codecs(spark, odd_files):
    dump_dir, files = odd_files
    assert scan_located_records(spark, dump_dir) == find_expected_record_spans(files)


def test_file_splits_do_not_drop_or_duplicate_records(spark, tmp_path):
    rng = random.Random(1)
    text = (
        "".join(
            f"<page>é{rng.randbytes(rng.randrange(150)).hex()}</page>"
            for _ in range(2500)
        )
        + "<page>cut"
    )
    files = {"big" + suffix: text for suffix in SUFFIXES}
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": 20_011,
        "spark.sql.files.openCostInBytes": 0,
    }
    with session_settings(spark, small_split_conf):
        assert scan_located_records(
            spark, write_files(tmp_path, files), large_file_bytes=1000
        ) == find_expected_record_spans(files)


def test_custom_tags_delimit_records(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.txt": "x«one»«two\r\n»»«three"})
    assert collect_sorted_rows(scan_tagged_records(spark, input_dir, "«", "»")) == [
        ("a.txt", "«one»"),
        ("a.txt", "«two\r\n»"),
    ]


@pytest.mark.parametrize(
    "tags",
    [
        ("[[", "]]"),
        ("{{", "}}"),
        ("<!--", "-->"),
        ("$$", "$$"),
        ("\n=", "=\n"),
        ("<b", "/b>"),
    ],
)
def test_tagged_scan_matches_whole_file_regex_search(
    spark, tmp_path, monkeypatch, tags
):
    rng = random.Random(1)
    fragments = [*tags * 2, *"".join(tags), "\n", "\n", "\r", "é😀", " "]
    texts = ["".join(rng.choices(fragments, k=size)) for size in (6000, 20, 20)] + [
        "\ufeff" + "x".join(tags)
    ]
    files = {
        f"{index}{suffix}": text
        for index, text in enumerate(texts)
        for suffix in SUFFIXES
    }
    pattern = re.compile(".*?".join(map(re.escape, tags)), re.DOTALL)
    monkeypatch.setattr(pieces, "_RUN_BITS", 5)
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 2003,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        actual = collect_sorted_rows(
            scan_tagged_records(spark, write_files(tmp_path, files), *tags)
        )
    assert actual == sorted(
        (name, span) for name, text in files.items() for span in pattern.findall(text)
    )


@pytest.mark.parametrize("tags", [("", "</a>"), ("<a>", None)])
def test_rejects_missing_tags(spark, tmp_path, tags):
    with pytest.raises(ValueError, match="tag"):
        scan_tagged_records(spark, str(tmp_path), *tags)


@pytest.mark.parametrize(
    ("name", "reason"), [("a.xml.gzip", "plain, .gz or .bz2"), ("a:b.xml", "colon")]
)
def test_rejects_file_names_that_spark_would_misread(spark, tmp_path, name, reason):
    with pytest.raises(ValueError, match=reason):
        dumps.load_dump(
            spark,
            write_files(tmp_path / "dump", {name: "<page></page>"}),
            f"{tmp_path}/table",
        )


def test_audit_covers_every_file(spark, odd_files):
    dump_dir, files = odd_files
    expected = {}
    for name, text in files.items():
        record_count = len(find_expected_record_spans({name: text}))
        expected[name] = (
            len(text.encode()),
            record_count,
            record_count,
            int(name.startswith("nested")),
            name.startswith("cut"),
        )
    assert collect_by_key(dumps.audit_dump(spark, dump_dir)) == expected


def test_strict_audit_error_lists_truncated_files(spark, tmp_path):
    dump_dir = write_files(
        tmp_path,
        {"good.xml": TEXTS["wrapped"], "a.xml": TEXTS["cut"], "b.xml.gz": TEXTS["cut"]},
    )
    with pytest.raises(dumps.TruncatedDumpError, match=r": a\.xml, b\.xml\.gz$"):
        dumps.audit_dump(spark, dump_dir, strict=True)


def test_incremental_load_ingests_only_new_files(spark, tmp_path):
    record = "<page><title>A b</title><id>4</id><text>x</text></page>\n"
    dump_dir = write_files(
        tmp_path / "dump", {"1.xml.gz": record * 2 + "<page></page>\n"}
    )
    table_path = str(tmp_path / "pages")
    assert dumps.load_dump(spark, dump_dir, table_path) == 1
    assert dumps.load_dump(spark, dump_dir, table_path) == 0
    write_files(tmp_path / "dump", {"2.xml": record})
    assert dumps.load_dump(spark, dump_dir, table_path) == 1

    page = ("A_b", 4, None, "x")
    expected = [
        ("1.xml.gz", "gzip", *page),
        ("1.xml.gz", "gzip", *page),
        ("2.xml", "none", *page),
    ]
    assert collect_sorted_rows(dumps.read_page_table(spark, table_path)) == expected
    assert collect_sorted_rows(dumps.read_quarantined_records(spark, table_path)) == [
        ("1.xml.gz", "<page></page>")
    ]
