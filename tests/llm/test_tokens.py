import pyarrow as pa
import pytest
import zstandard
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers.pre_tokenizers import ByteLevel

from blotter.llm.queries import BYTE_VOCABULARY_FILE, WORD_VOCABULARY_FILE
from blotter.llm.tokens import Vocabulary, WordEncoder
from tests.llm.corpus import encode_text

TEXT_FRAGMENTS = [
    *" \n\t\r\0\x1f\x85\xa0\u2003\u3000\u0301,.'1aAΣé東😀",
    "  ",
    "'s",
    "word",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), max_size=5
)


@pytest.fixture(scope="module", params=[BYTE_VOCABULARY_FILE, WORD_VOCABULARY_FILE])
def file_and_encoder(request):
    return request.param, WordEncoder(Vocabulary.load(request.param), capacity=50)


def split_ids_by_text(ids, offsets):
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=500, deadline=None, database=None)
@given(texts=TEXTS)
@example(texts=["\n\n", "a", "\n\n<|endoftext|>"])
def test_word_encoder_matches_tokenizer_under_cache_eviction(file_and_encoder, texts):
    vocabulary_file, encoder = file_and_encoder
    actual = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    assert encoder.cuts_hold and split_ids_by_text(*actual) == [
        encode_text(vocabulary_file, text) for text in texts
    ]


def test_falls_back_to_whole_texts_when_tokenizer_rules_cross_word_boundaries():
    tokenizer = Vocabulary.load(BYTE_VOCABULARY_FILE).tokenizer()
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    encoder = WordEncoder(Vocabulary(zstandard.compress(tokenizer.to_str().encode())))
    assert not encoder.cuts_hold
    assert split_ids_by_text(*encoder.encode(pa.array(["one, two."]))) == [
        tokenizer.encode("one, two.").ids
    ]


def test_special_tokens_can_be_encoded_as_plain_text():
    vocabulary = Vocabulary.load(BYTE_VOCABULARY_FILE, specials_as_text=True)
    ids, _ = vocabulary.encode(pa.array(["a <|endoftext|>"]), end_id=70_000)
    assert 50256 not in ids and ids[-1] == 70_000
