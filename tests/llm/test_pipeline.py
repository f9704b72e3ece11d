"""End-to-end tests for the corpus pipeline on handcrafted inputs. All PII is synthetic."""

from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from linkloom.llm.queries import SCHEMAS, read_corpus_table
from linkloom.llm.storage import store
from tests.helpers import make_arrow_table
from tests.llm.corpus import pack_ids, make_random_text

CONFLICTING_COLUMNS = ["kept", "row", "component_id", "pseudonyms", "ids"]


def write_corpus(data_dir, **tables):
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_affects_only_targeted_rows(spark, tmp_path, ids_of):
    benchmark_item = make_random_text(1, 25)
    shared_passage = make_random_text(2, 60)
    original = make_random_text(3, 200)
    texts = {
        1: original,
        2: make_random_text(4, 30_000),
        3: f"{shared_passage} {make_random_text(5, 100)}",
        4: f"{make_random_text(6, 100)} {shared_passage}",
        5: f"{make_random_text(7, 80)} write to kim@example.org by May 17, 1999",
        10: None,
        11: "",
        12: f"{make_random_text(8, 30)}\n" * 4,
        20: original,
        21: f"Note: {original}",
        30: f"{make_random_text(9, 3000)} {benchmark_item} {make_random_text(10, 50)}",
    }
    rows = [
        (key, text, None, None, text and len(text) or None)
        for key, text in [*texts.items(), (None, original)]
    ]
    data_dir = write_corpus(
        tmp_path, documents=[*rows, rows[0]], benchmark=[(1, benchmark_item)]
    )
    docs_df = read_corpus_table(spark, data_dir, "documents").withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    )
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    expected_ids_by_stage = [
        [0, 1, 1, 2, 3, 4, 5, 20, 21, 30],
        [1, 2, 3, 4, 5, 30],
        [1, 2, 3, 4, 5],
        [1, 2, 3, 4, 5],
    ]
    for (_, stage), expected_ids in zip(
        cleaning_stages, expected_ids_by_stage, strict=True
    ):
        input_dtypes = docs_df.dtypes
        docs_df = store(stage(spark, docs_df, data_dir))
        output_rows = docs_df.collect()
        assert (
            docs_df.dtypes == input_dtypes
            and sorted(row.doc_id or 0 for row in output_rows) == expected_ids
        )
        assert all(
            row[5:] == ("mine",) * len(CONFLICTING_COLUMNS)
            and row.n_chars == len(row.text)
            for row in output_rows
        )

    cleaned_texts = {row.doc_id: row.text for row in output_rows}
    assert [
        doc_id for doc_id in cleaned_texts if cleaned_texts[doc_id] != texts[doc_id]
    ] == [5]
    assert "kim@" not in cleaned_texts[5] and "May 17, 1999" not in cleaned_texts[5]
    packed_ids = defaultdict(bytes)
    for piece in sorted(packing_stage(spark, docs_df, data_dir).collect()):
        packed_ids[piece.doc_id] += piece.ids
    assert packed_ids == {
        doc_id: pack_ids(ids_of(text)) for doc_id, text in cleaned_texts.items()
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    pieces_df = corpus_pipeline.run(
        spark,
        write_corpus(tmp_path, documents=[], benchmark=[(1, make_random_text(1, 25))]),
    )
    assert pieces_df.collect() == [] and "sequence_id" in pieces_df.columns
