"""Test BPE tree concatenation and the WordPiece longest-match automaton against ``tokenizers``."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordPiece

from skyledger.llm import vocabulary
from skyledger.llm.bpe import (
    TOKEN_ID,
    EncodedText,
    concatenate_tree,
    decode_tokens,
    encode_texts,
    load_tokenizer,
)
from skyledger.llm.queries import (
    BPE_FILE,
    WORD_PIECE_FILE,
    read_corpus_table,
    token_digests,
    word_piece_counts,
)
from skyledger.llm.token_counts import count_tokens, load_word_pieces
from skyledger.llm.vocabulary import get_tokenizer_path
from tests.helpers import create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_id_order,
    generate_text,
)
from tests.llm.plain import split_on_whitespace

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
# Fragments whose tokenization depends on the adjacent text.
EDGE_CASE_FRAGMENTS = [
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
        "'",
        "'s",
        "'ll",
        "!!",
        "12",
        "the",
        "Σ",
        "İ",
    ],
    *["e", "́", "̖" * 40, "ᄀ", "ᅡ", "ᆨ", "丘", "😀", "\x00", "\x01", "\x1c"],
    *[
        " ",
        "\n",
        " ",
        "\u0085",
        " " * 70,
        "a" * 70,
        "ab" * 40,
        "-" * 33,
        "unbelievable",
    ],
]


@pytest.fixture(scope="module", params=[BPE_FILE, BYTE_LEVEL_FILE])
def bpe_file(request) -> str:
    return get_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def tokenizer(bpe_file) -> Tokenizer:
    return load_tokenizer(bpe_file)


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> np.ndarray:
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, TOKEN_ID
    )


def reference_tokenize(
    tokenizer: Tokenizer, text: str | None
) -> tuple[int, bytes, str]:
    ids = encode_token_ids(tokenizer, text)
    return (
        len(ids),
        ids.tobytes(),
        tokenizer.decode(ids.tolist(), skip_special_tokens=False),
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    bits=st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), min_size=1, max_size=60),
    leaf=st.integers(7, 300),
)
def test_tree_concatenation_matches_full_text_encoding(tokenizer, bits, leaf):
    text = "".join(bits)
    chunks = [text[start : start + leaf] for start in range(0, len(text), leaf)]
    merged = concatenate_tree(
        tokenizer,
        [EncodedText(chunk, encode_token_ids(tokenizer, chunk)) for chunk in chunks],
    )
    assert merged.ids.tolist() == encode_token_ids(tokenizer, text).tolist()


def test_short_and_long_texts_are_encoded_and_decoded(
    spark, tokenizer, bpe_file, monkeypatch
):
    monkeypatch.setattr(vocabulary, "_MEMO_BYTES", 1000)
    rng = random.Random(0)
    texts = ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=count)) for count in range(80)]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        generate_text(0, 8000),
        generate_text(1, 900).replace(" ", ""),
        "a😀" * 3000,
    ]
    encoded_df = encode_texts(documents(spark, texts), bpe_file, leaf_chars=200)
    actual = collect_in_id_order(
        decode_tokens(encoded_df, bpe_file), "n_tokens", "token_ids", "decoded"
    )
    assert actual == [reference_tokenize(tokenizer, text) for text in texts]


def test_decoding_ignores_null_and_unknown_ids(spark, tokenizer, bpe_file):
    rows = [(0, None), (1, np.array([300, 10**9, 301], TOKEN_ID).tobytes())]
    decoded_df = decode_tokens(
        create_df(spark, rows, "doc_id long, token_ids binary"), bpe_file
    )
    assert collect_in_id_order(decoded_df, "decoded") == [
        ("",),
        (tokenizer.decode([300, 301]),),
    ]


def test_sample_corpus_digests_match_reference(spark, sample_dir):
    tokenizer = load_tokenizer(get_tokenizer_path(BPE_FILE))
    texts = collect_in_id_order(
        read_corpus_table(spark, sample_dir, "documents"), "text"
    )
    digests_df = token_digests(spark, sample_dir)
    assert collect_in_id_order(
        digests_df, "n_tokens", "ids_sha256", "decoded_sha256"
    ) == [
        (
            count,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest(),
        )
        for count, ids, decoded in (
            reference_tokenize(tokenizer, text) for (text,) in texts
        )
    ]


def word_piece_totals(pieces: list[str], texts: list) -> list[tuple]:
    vocab = {piece: token_id for token_id, piece in enumerate(["[UNK]", *pieces])}
    model = WordPiece(vocab, unk_token="[UNK]", max_input_chars_per_word=10**9)

    def compute_counts(words: list[str]) -> tuple:
        ids = [token.id for word in words for token in model.tokenize(word)]
        return len(words), len(ids), ids.count(0)

    return [compute_counts(split_on_whitespace(text)) for text in texts]


@pytest.mark.parametrize("seed", range(4))
def test_token_counts_match_reference_with_incomplete_vocabularies(spark, seed):
    rng = random.Random(seed)

    def generate_word(max_length: int) -> str:
        return "".join(rng.choices("abé", k=rng.randint(1, max_length)))

    pieces = sorted(
        {rng.choice(["", "##"]) + generate_word(5) for _ in range(60)} | {"x", "##xx"}
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 3001,
        *(f"{generate_word(14)} {generate_word(4)}" for _ in range(400)),
    ]
    counts_df = count_tokens(documents(spark, texts), pieces)
    actual = collect_in_id_order(counts_df, "n_words", "n_tokens", "n_unknown_words")
    assert actual == word_piece_totals(pieces, texts)


def test_tokenizes_million_character_word_in_single_pass(spark):
    pieces = ["a", "##a", "##" + "a" * 1000 + "b"]
    assert (
        count_tokens(documents(spark, ["a" * 10**6]), pieces).first().n_tokens == 10**6
    )


def test_sample_corpus_token_counts_match_reference(spark, sample_dir):
    texts = collect_in_id_order(
        read_corpus_table(spark, sample_dir, "documents"), "text"
    )
    pieces = load_word_pieces(get_tokenizer_path(WORD_PIECE_FILE))
    counts_df = word_piece_counts(spark, sample_dir)
    assert collect_in_id_order(counts_df, *counts_df.columns[1:]) == word_piece_totals(
        pieces, sum(texts, ())
    )
