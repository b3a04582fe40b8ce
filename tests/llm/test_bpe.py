"""Tests for the backtracking BPE encoder, using tiktoken as the reference implementation."""

import hashlib
import os
import random
from array import array

import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from coldframe.llm import bpe, queries
from tests.llm.support import make_documents, random_text, read_table_rows
from tests.support import get_executed_plan, collect_sorted


def make_reference_encoder(vocabulary):
    return tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_vocabulary()


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoder_matches_tiktoken_for_any_piece(name, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_PIECES", 10)
    monkeypatch.setattr(bpe, "REMEMBERED_PAIRS", 50)
    no_split_vocab = bpe.Vocabulary.load(
        os.path.join(os.environ["TOKENIZER_DIR"], name), r"(?s).+"
    )
    encoder = bpe.BacktrackingEncoder(no_split_vocab.ranks)
    reference = make_reference_encoder(no_split_vocab)

    @examples(deadline=None, database=None, max_examples=500)
    @given(st.text(min_size=1) | st.text("aeinrst .-=0", min_size=1, max_size=200))
    def assert_matches_reference(piece):
        assert array("i", encoder[piece]).tolist() == reference.encode_ordinary(piece)

    assert_matches_reference()


def test_round_trips_edge_case_texts(spark, vocabulary):
    texts = [
        None,
        "",
        "It's  \n\n ok ",
        "a\x1c\x85\xa0\u2003b",
        "<|endoftext|>",
        "漢字😀",
        "x",
        "x",
    ]
    texts += ["a" * 50_001, "=" * 3001, random_text(random.Random(1), 20_000)]
    docs = make_documents(spark, texts).withColumn("token_ids", lit("own"))
    result = collect_sorted(bpe.decode(bpe.encode(docs, vocabulary), vocabulary))
    encode = make_reference_encoder(vocabulary).encode_ordinary
    assert result == [
        (n, t, encode(t or ""), (t or "").encode()) for n, t in enumerate(texts)
    ]


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_unicode_character_classes_match_tiktoken(kind):
    characters = "".join(
        chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000
    )
    byte_encoder = make_reference_encoder(
        bpe.Vocabulary({bytes([byte]): byte for byte in range(256)}, kind)
    )
    expected = set(bytes(byte_encoder.encode_ordinary(characters)).decode())
    masked = regex.sub(bpe.RECENT_CHARACTERS, bpe.NONCHARACTER, characters)
    assert not expected.symmetric_difference(regex.findall(kind, masked))


def test_pretokenization_of_recent_unicode_characters_matches_tiktoken(
    spark, vocabulary
):
    texts = [
        f"a{char}'s 1{char}'ll {char}{char}..." for char in "\u088f\U00011de0\U000323b0"
    ]
    texts.append("it's")
    encode = make_reference_encoder(vocabulary).encode_ordinary
    result = collect_sorted(bpe.round_trip(make_documents(spark, texts), vocabulary))
    assert result == [
        (n, text, encode(text), text.encode()) for n, text in enumerate(texts)
    ]


def test_decode_with_null_arrays_unknown_ids_and_empty_input(spark, vocabulary):
    def decode_ids(ids):
        df = spark.range(1).select(lit(ids).cast("array<int>").alias("token_ids"))
        return bpe.decode(df, vocabulary).first().decoded

    assert decode_ids(None) == b""
    with pytest.raises(PythonException):
        decode_ids([len(vocabulary.ranks)])
    assert (
        bpe.decode(
            bpe.encode(make_documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_query_matches_tiktoken_and_encodes_once(spark, corpus_dir, vocabulary):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encode = make_reference_encoder(vocabulary).encode_ordinary
    expected = [
        (doc_id, len(ids), hash_text(" ".join(map(str, ids))), hash_text(text))
        for doc_id, text in read_table_rows(corpus_dir, "documents", "doc_id", "text")
        for ids in [encode(text)]
    ]
    result_df = queries.bpe_round_trip(spark, corpus_dir)
    assert collect_sorted(result_df) == sorted(expected)
    assert get_executed_plan(result_df).count("by_slices") == 1
