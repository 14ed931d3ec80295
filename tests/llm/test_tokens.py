"""Compare both encoders with their reference libraries on unsplit texts, and test decoding."""

import hashlib
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql.functions import lit, unhex
from tokenizers import Tokenizer

from matinee.llm import jobs, packed, word_encoder
from matinee.llm.byte_bpe import SPLIT_PATTERN, ByteCodec
from matinee.llm.word_encoder import WordEncoder
from tests.llm.corpora import EDGE_CASE_TEXTS, apply

# Fragments that the split pattern treats specially, concatenated at random to build test inputs.
FRAGMENTS = [*"   \n\n\t\r\x0b\x1c\x85\xa0 　.,'7é漢。😀", "'s", "'ll", "word", "é"]


def tokenizer_edge_cases():
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(3_000)
    ]
    whitespace_texts = [
        f"a{char * 1_500}{suffix}"
        for char in " \n"
        for suffix in ("", "b", " b", "\x1c")
    ]
    return EDGE_CASE_TEXTS + random_texts + whitespace_texts


@pytest.fixture(scope="module")
def codec(vocabulary):
    return ByteCodec.from_file(vocabulary("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={}
    )


def test_digests_match_tiktoken(spark, odd_corpus, odd_documents, library):
    def expected_row(doc_id, text):
        ids = np.array(library.encode_ordinary(text), "<u4")
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(raw).hexdigest() for raw in (ids, text.encode())),
        )

    result_df = jobs.token_round_trip(spark, odd_corpus)
    assert result_df.collect() == [
        expected_row(doc_id, text or "") for doc_id, text, _ in odd_documents
    ]
    assert (
        result_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("encode_texts(")
        == 1
    )


def test_splitting_at_every_safe_boundary_preserves_token_ids(spark, codec, library):
    texts = tokenizer_edge_cases()
    actual = apply(
        spark, texts, packed.as_array(replace(codec, segment_chars=1).encode("text"))
    )
    assert actual == [library.encode_ordinary(text or "") for text in texts]


def test_whitespace_run_too_long_for_tiktoken_round_trips(spark, codec):
    text = "a" + " " * 2_000_000 + "b"
    assert apply(spark, [text], codec.decode(codec.encode("text"))) == [text.encode()]


def test_partial_utf8_character_decodes_to_raw_bytes(spark, codec):
    ids = np.array([codec.ranks[b"\xe6"], codec.ranks[b"a"]], "<u2").tobytes()
    df = spark.createDataFrame([(ids,), (None,)], "ids binary")
    assert df.select(codec.decode("ids", id_bytes=2)).collect() == [(b"\xe6a",), (b"",)]


def test_invalid_utf8_is_read_as_replacement_characters(spark, codec):
    invalid_df = spark.range(1).select(
        unhex(lit("61ff62")).cast("string").alias("text")
    )
    assert (
        invalid_df.select(codec.decode(codec.encode("text"))).first()[0]
        == "a�b".encode()
    )


def test_word_cache_eviction_preserves_token_ids(vocabulary, monkeypatch):
    definition = WordEncoder.from_file(vocabulary("byte_bpe_50k.json")).definition
    words, _ = word_encoder._words(
        pa.array([text or "" for text in tokenizer_edge_cases()])
    )
    expected = word_encoder._WordCache(definition, 2).ids_of(words)
    monkeypatch.setattr(word_encoder, "_KNOWN_BYTES", 5_000)
    cache = word_encoder._WordCache(definition, 2)
    batches = [
        cache.ids_of(words[start : start + 100]) for start in range(0, len(words), 100)
    ]
    assert pa.concat_arrays(batches) == expected


def test_word_deduplication_preserves_token_ids(spark, vocabulary):
    path = vocabulary("byte_bpe_50k.json")
    texts = tokenizer_edge_cases()
    encoder = WordEncoder.from_file(path)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    actual = apply(
        spark, texts, packed.as_array(encoder.encode("text", 1), encoder.id_bytes)
    )
    reference_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert actual == [[*ids, 1] for ids in reference_ids]


def test_rejects_tokenizer_that_modifies_text(vocabulary):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        WordEncoder.from_file(vocabulary("word_bpe_49k.json"))
