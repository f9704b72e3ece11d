from __future__ import annotations

import os
from collections.abc import Callable

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from linkloom.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary(spark: SparkSession) -> Vocabulary:
    return Vocabulary.load(spark)


@pytest.fixture(scope="session")
def ids_of() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that calls the tokenizer directly and appends the EOS token id."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="session")
def sample_texts(sample_tables: str) -> dict[int, str]:
    documents = pq.read_table(f"{sample_tables}/documents.parquet").to_pydict()
    return dict(zip(documents["doc_id"], documents["text"], strict=True))
