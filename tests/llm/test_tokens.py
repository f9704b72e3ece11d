"""Tests that the encoder produces exactly the same token IDs as the tokenizer."""

import itertools
import os

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer

from linkloom.llm import tokens
from linkloom.llm.tokens import Vocabulary

FRAGMENTS = [
    " ",
    " ",
    " ",
    "\n",
    "\t",
    " ",
    " ",
    "\x1c",
    "a",
    "the",
    "'s",
    "é",
    "😀",
    "7",
    ".",
    "<|endoftext|>",
]


def encode_texts(vocabulary, texts):
    ids, offsets = vocabulary.encode(pa.array(["skipped", *texts], pa.string())[1:])
    return [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
        | st.text(max_size=20),
        max_size=6,
    )
)
@example(["x ", " ", "y"])
def test_per_word_encoding_matches_tokenizer(vocabulary, ids_of, texts):
    assert encode_texts(vocabulary, texts) == [ids_of(text) for text in texts]


def test_other_tokenizer_types_encode_unsplit_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Hello  big\nWorld", ""]
    expected = [
        [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 70_000]
        for text in texts
    ]
    assert encode_texts(Vocabulary.load(spark, path, end_id=70_000), texts) == expected


@pytest.fixture
def tokenized(monkeypatch):
    """Record the texts passed to the tokenizer."""
    seen = []
    original_encode = tokens._TextEncoder.encode

    def encode_spy(self, texts):
        seen.extend(texts.to_pylist())
        return original_encode(self, texts)

    monkeypatch.setattr(tokens._TextEncoder, "encode", encode_spy)
    return seen


def test_cached_word_next_to_punctuation_is_not_retokenized(spark, ids_of, tokenized):
    vocabulary = Vocabulary.load(spark)
    text = "Rivers flow, flow; flow!\nRivers flow\n\nRivers flow"
    encode_texts(vocabulary, ["Rivers flow"])
    tokenized.clear()
    assert encode_texts(vocabulary, [text]) == [ids_of(text)]
    assert not any(char.isalpha() for char in "".join(tokenized))


def test_full_cache_admits_frequent_words_and_evicts_rare_words(
    spark, ids_of, tokenized, monkeypatch
):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 4000)
    vocabulary = Vocabulary.load(spark)
    for batch in range(60):
        text = "".join(f" rare{batch}x{i}y" for i in range(20)) + " latecomer" * (
            batch >= 20
        )
        assert encode_texts(vocabulary, [text]) == [ids_of(text)]
    encode_texts(vocabulary, [" rare0x0y"])
    assert "".join(tokenized).count("latecomer") <= 2
    assert "".join(tokenized).count("rare0x0y") == 2


@pytest.mark.parametrize("room", [0, 200, 1 << 20])
def test_words_with_same_prefix_and_suffix_do_not_collide_in_cache(
    spark, ids_of, monkeypatch, room
):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", room)
    vocabulary = Vocabulary.load(spark)
    texts = [f" samestart{middle}sameending" for middle in "abc\0"]
    for batch in (texts, texts[:1], [""], texts[::-1], texts[1:]):
        assert encode_texts(vocabulary, batch) == [ids_of(text) for text in batch]


@pytest.mark.parametrize(
    "added", [[], ["s.s", "\n\n"], [AddedToken("s", single_word=True), "<s'>"]]
)
def test_splitting_on_punctuation_preserves_token_ids(spark, tmp_path, added):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.add_tokens(added)
    tokenizer.save(f"{tmp_path}/tokenizer.json")
    vocabulary = Vocabulary.load(spark, f"{tmp_path}/tokenizer.json")
    fragments = [" ", "\n", "\u2003", "s", "é", "7", ".", "'", "<s'>"]
    texts = [
        "".join(combination) for combination in itertools.product(fragments, repeat=5)
    ]
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for text in texts
    ]
    assert encode_texts(vocabulary, texts) == expected
