import hashlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbline.llm import queries, vocabularies
from ebbline.llm.sentence_pieces import (
    DEFAULT_MODEL,
    SentencePieceCodec,
    decode_ids,
    encode_texts,
)
from ebbline.llm.vocabularies import TOKEN_ID_DTYPE, WordCache, read_tokenizer_file
from ebbline.sources.tables import create_small_df
from tests.llm.corpora import (
    add_conflicting_columns,
    make_edge_case_documents,
    load_sample_documents,
    table,
)
from tests.support import get_sample_data_dir, collect_sorted_rows


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_proto=read_tokenizer_file(DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def codec():
    return SentencePieceCodec(read_tokenizer_file(DEFAULT_MODEL))


def stored(ids):
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.text() | st.text("the in ▁\r\n=.<s>", max_size=80) | st.text(" a", max_size=80)
)
def test_encode_matches_sentencepiece(codec, library, text):
    assert codec.encode([text.encode()]) == [stored(library.encode(text))]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.integers(0, 270)
        | st.integers(0, 31_999)
        | st.sampled_from([1, 229, 153, 132])
    )
)
def test_decode_matches_sentencepiece(codec, library, ids):
    assert codec.decode(stored(ids)) == (library.decode(ids) or "")


def test_encode_checked_detects_incorrect_merge(monkeypatch):
    monkeypatch.setattr(SentencePieceCodec, "_merge", lambda self, word: iter(word))
    with pytest.raises(ValueError, match="differ"):
        SentencePieceCodec(read_tokenizer_file(DEFAULT_MODEL)).encode_checked(
            [b"some words"], share=0
        )


def test_small_word_cache_handles_collisions_and_eviction(monkeypatch):
    monkeypatch.setattr(vocabularies, "CACHED_WORDS", 8)
    cache = WordCache(lambda words: [word.upper() for word in words])
    encoded_words = []
    for i in range(200):
        vocabulary = pa.array([b"the", b"w%d" % i])
        actual = cache.encode(vocabulary, np.array([0, 1, 0]), np.array([0, 0, 3]))
        assert actual == [b"", b"THEW%dTHE" % i]
        encoded_words += cache.latest_words
    assert 1 < encoded_words.count(b"the") < 100


def test_edge_case_documents_round_trip_through_encode_and_decode(spark, library):
    documents = [*make_edge_case_documents(), (1, "ab" * 20_000), (2, " " * 5_000)]
    encoded_df = encode_texts(
        add_conflicting_columns(table(spark, documents)), check_share=1.0
    )
    actual = collect_sorted_rows(
        decode_ids(encoded_df), "text", "ids", "n_tokens", "decoded"
    )
    assert len(actual) == len(documents)
    for text, *results in actual:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert results == [stored(ids), len(ids), text or ""]


def test_handles_null_token_ids_and_empty_input(spark):
    assert collect_sorted_rows(
        decode_ids(create_small_df(spark, [(None,)], "ids binary"))
    ) == [(None, "")]
    assert collect_sorted_rows(encode_texts(table(spark, []))) == []


def test_report_matches_sentencepiece(spark, library):
    expected = []
    for doc_id, text in load_sample_documents("sf0.01"):
        ids = library.encode(text, add_bos=True, add_eos=True)
        hash_inputs = stored(ids), library.decode(ids).encode()
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in hash_inputs),
            )
        )
    assert (
        collect_sorted_rows(
            queries.sentence_piece_round_trip(spark, get_sample_data_dir("sf0.01"))
        )
        == expected
    )
