"""Check the word cache and the tree-reduction codec against the tokenizers and tiktoken libraries."""

from __future__ import annotations

import hashlib

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from assaylake.llm import byte_pairs, queries
from assaylake.llm.arrays import to_list_array
from assaylake.llm.texts import Texts
from assaylake.llm.tokenization import LibraryEncoder, WordCache, get_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passes_other_columns_through,
    generate_text,
)

_SPACES = " \n\t\r\x0b\x1c\x85\xa0\u2028\u3000"
_TEXT_FRAGMENTS = [
    *_SPACES,
    *".,!'$|×÷éÉßстдs1२日😀\0",
    "  ",
    "the",
    "'ll",
    "'t",
    "<|endoftext|>",
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=4,
)


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return byte_pairs.read_ranks(get_vocabulary_path(queries.MERGE_RANKS))


@pytest.fixture(scope="module")
def codec(ranks) -> byte_pairs.Codec:
    return byte_pairs.Codec(ranks)


@pytest.fixture(scope="module")
def tiktoken_ids(ranks):
    encoding = tiktoken.Encoding(
        "own",
        pat_str=byte_pairs.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def encoder(spark, tokenizer_file) -> LibraryEncoder:
    return LibraryEncoder(spark, tokenizer_file)


@settings(deadline=None, max_examples=300)
@given(edge_case_texts)
def test_per_word_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    actual = to_list_array(*encoder.encode(Texts.of(texts), end_id=2)).to_pylist()
    assert actual == [[*library_ids(text), 2] for text in texts]


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark):
    path = get_vocabulary_path("word_bpe_49k.json")
    text = "It's  Mixed,\ntext."
    ids, _ = LibraryEncoder(spark, path).encode(Texts.of([text]), end_id=2)
    assert ids.tolist() == [
        *Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids,
        2,
    ]


def test_word_cache_is_correct_after_overflow():
    cache = WordCache(list, slot_bits=4)
    for seed in range(30):
        text = generate_text(seed % 7, seed)
        assert bytes(cache.encode(Texts.of([text]))[0].tolist()) == text.encode()


@settings(deadline=None, max_examples=300)
@given(edge_case_texts)
def test_codec_matches_tiktoken_and_round_trips(codec, tiktoken_ids, texts):
    ids = codec.encode(Texts.of(texts))
    assert ids.to_pylist() == list(map(tiktoken_ids, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("aent-=0", max_size=20).map(str.encode), min_size=3, max_size=3)
)
def test_join_is_associative_and_matches_encoding_concatenated_bytes(codec, parts):
    a, b, c = map(codec.merge, parts)
    assert (
        codec.join(codec.join(a, b), c)
        == codec.join(a, codec.join(b, c))
        == codec.merge(b"".join(parts))
    )


@pytest.mark.parametrize(
    "piece", ["a" * 20_001, "-" * 9999, "0123456789" * 777, "ababb" * 3001, " " * 4097]
)
def test_codec_matches_tiktoken_on_very_long_pieces(codec, tiktoken_ids, piece):
    assert codec.encode(Texts.of([piece])).to_pylist() == [tiktoken_ids(piece)]


def test_edge_case_rows_round_trip(spark, odd, empty, tiktoken_ids):
    codec = byte_pairs.load_codec(spark, get_vocabulary_path(queries.MERGE_RANKS))
    encoded_df = byte_pairs.encode(odd, codec).cache()
    rows = encoded_df.select(byte_pairs.decode_tokens("ids", codec), "ids").collect()
    assert sorted(map(tuple, rows)) == sorted(
        (text.encode(), tiktoken_ids(text)) for text in EDGE_CASE_TEXTS
    )
    assert_passes_other_columns_through(encoded_df, "ids")
    assert byte_pairs.round_trip_digests(empty, codec).collect() == []


def test_round_trip_on_realistic_corpus(spark, tables, labelled, tiktoken_ids):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(labelled.text[doc_id]),
        )
        for doc_id, ids in labelled.text.map(tiktoken_ids).items()
    ]
    assert sorted(queries.byte_pair_round_trip(spark, tables).collect()) == expected
