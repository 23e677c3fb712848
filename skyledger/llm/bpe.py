"""Byte-pair encoding (BPE) of whole documents by tree concatenation, and token decoding.

A long text is split into fixed-size chunks (leaves), ignoring word boundaries, and the leaves are
encoded by different tasks. The encodings are then merged pairwise, bottom-up. A split can change
nearby tokens, so a window around each boundary is re-encoded and doubled in size until its tokens
match both halves.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm.arrays import (
    as_binary,
    lengths_to_bounds,
    flatten_to_bytes,
    split_by_size,
)
from skyledger.llm.frames import (
    DOCUMENT_KEY,
    Passthrough,
    with_document_key,
    text_of,
    limit_arrow_batch_size,
)
from skyledger.llm.vocabulary import WordCache

LEAF_CHARS = 16_384
TOKEN_ID = np.dtype("<u4")

_MIN_MATCHING_TOKENS = 4
_MIN_WINDOW_CHARS = 32
_CHARS_PER_CALL = 1 << 11
_WHITESPACE_PROBE = " It's\t\t12 3\n\nÉ!! ?\r\n\v\fa  b "


class EncodedText(NamedTuple):
    """A text fragment and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def encode_texts(
    documents: DataFrame, tokenizer_path: str, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Add ``token_ids``, packed as little-endian unsigned 32-bit integers, and ``n_tokens``.

    The ids match the ``tokenizers`` library's output for the whole ``text``, without added
    special tokens, truncation or padding. Texts that fit in one leaf are not shuffled.

    Null and empty texts have no tokens. All rows are preserved, including duplicates, and existing
    columns with the output names are overwritten. Empty input produces an empty result.
    """
    limit_arrow_batch_size(documents.sparkSession)
    tokenizer = load_tokenizer(tokenizer_path)
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer)
    encode_by_word = _ignores_whitespace(tokenizer)

    @F.arrow_udf("binary")
    def encode_leaves(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = WordCache(lambda words: _encode_batch(tokenizer_bc.value, words))
        for texts in batches:
            if encode_by_word:
                words = cache(texts)
                ids = words.values.values
                bounds = words.values.offsets.take(words.offsets)
            else:
                encoded = _encode_batch(tokenizer_bc.value, texts.to_pylist())
                ids, bounds = encoded.values, encoded.offsets
            yield as_binary(
                ids.to_numpy().astype(TOKEN_ID, copy=False), bounds.to_numpy()
            )
        cache.close()

    @F.arrow_udf("binary")
    def merge_leaves(texts: pa.Array, leaf_ids: pa.Array) -> pa.Array:
        def merge_document(text: str, packed_ids: list[bytes]) -> bytes:
            leaves = [
                EncodedText(
                    text[start : start + leaf_chars], np.frombuffer(ids, TOKEN_ID)
                )
                for start, ids in zip(
                    range(0, len(text), leaf_chars), packed_ids, strict=True
                )
            ]
            return concatenate_tree(tokenizer_bc.value, leaves).ids.tobytes()

        return pa.array(
            map(merge_document, texts.to_pylist(), leaf_ids.to_pylist()), pa.binary()
        )

    # Mark as nondeterministic so the optimizer does not re-encode for every UDF that reads the ids.
    encode_udf = encode_leaves.asNondeterministic()
    merge_udf = merge_leaves.asNondeterministic()
    passthrough = with_document_key(documents)
    is_long = F.length("text") > leaf_chars
    short_docs = passthrough.rows.where(~is_long).withColumn(
        "token_ids", encode_udf("text")
    )

    long_docs = passthrough.rows.where(is_long)
    leaf_texts = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{leaf_chars}}}+"), 0)
    leaves = long_docs.select(
        *DOCUMENT_KEY, F.posexplode(leaf_texts).alias("leaf", "text")
    )
    leaves_by_doc = (
        leaves.hint("rebalance", *DOCUMENT_KEY, "leaf")
        .withColumn("ids", encode_udf("text"))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sort_array(F.collect_set(F.struct("leaf", "ids")))["ids"].alias("leaves")
        )
    )
    merged_ids = merge_udf(text_of(passthrough.passed("text")), "leaves")
    merged_docs = long_docs.join(leaves_by_doc, DOCUMENT_KEY).withColumn(
        "token_ids", merged_ids
    )

    n_tokens = (F.length("token_ids") / TOKEN_ID.itemsize).cast("long")
    result = short_docs.unionByName(merged_docs.drop("leaves")).withColumn(
        "n_tokens", n_tokens
    )
    return passthrough.restore(result, "token_ids", "n_tokens")


def decode_tokens(encoded_docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the tokenizer's decoding of ``token_ids``, including special tokens.

    Null and empty ids decode to an empty string, and out-of-vocabulary ids are skipped. If the
    tokenizer has no decoder, tokens are joined with spaces.
    """
    limit_arrow_batch_size(encoded_docs.sparkSession)
    decoder = load_tokenizer(tokenizer_path)
    if decoder.decoder is None:
        vocab_ids = range(max(decoder.get_vocab().values()) + 1)
        decoder = pa.array([*map(decoder.id_to_token, vocab_ids), None], pa.string())
    decoder_bc = encoded_docs.sparkSession.sparkContext.broadcast(decoder)

    @F.arrow_udf("string")
    def decode(packed_ids: pa.Array) -> pa.Array:
        data, bounds = flatten_to_bytes(packed_ids.fill_null(b""))
        ids, bounds = data.view(TOKEN_ID), bounds // TOKEN_ID.itemsize
        if isinstance(decoder_bc.value, Tokenizer):
            rows = (ids[start:stop].tolist() for start, stop in zip(bounds, bounds[1:]))
            texts = (
                decoder_bc.value.decode(row, skip_special_tokens=False) for row in rows
            )
            return pa.array(texts, pa.string())
        tokens = decoder_bc.value.take(np.minimum(ids, len(decoder_bc.value) - 1))
        if tokens.null_count:
            bounds = lengths_to_bounds(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[bounds]
        return pc.binary_join(pa.ListArray.from_arrays(bounds, tokens.drop_null()), " ")

    passthrough = Passthrough(encoded_docs, decoded=decode("token_ids"))
    return passthrough.restore(passthrough.rows, "decoded")


def load_tokenizer(tokenizer_path: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def concatenate_tree(
    tokenizer: Tokenizer, leaves: Sequence[EncodedText]
) -> EncodedText:
    """Recursively merge encoded leaves into the encoding of their concatenated text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    left = concatenate_tree(tokenizer, leaves[:middle])
    return _concatenate(tokenizer, left, concatenate_tree(tokenizer, leaves[middle:]))


def _concatenate(
    tokenizer: Tokenizer, left: EncodedText, right: EncodedText
) -> EncodedText:
    """Merge two encodings by re-encoding a window around their boundary and splicing it in.

    A token sequence is the byte-pair encoding of its text if every adjacent pair is. The splice is
    therefore exact once the window overlaps each half with the same tokens at the same positions.
    """
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    lookback = lookahead = max(
        [_MIN_WINDOW_CHARS, *(2 * len(token.content) for token in added_tokens)]
    )
    while True:
        tail = _encode(tokenizer, left.text[-lookback:])
        head = _encode(tokenizer, right.text[:lookahead])
        window = _encode(tokenizer, tail.text + head.text).ids
        prefix_len = _common_prefix_length(tail.ids, window)
        suffix_len = _common_prefix_length(head.ids[::-1], window[prefix_len:][::-1])
        left_matches = _matches_window_tokens(
            _reverse_tokens(left), _reverse_tokens(tail), prefix_len
        )
        right_matches = _matches_window_tokens(right, head, suffix_len)
        if left_matches and right_matches:
            break
        lookback *= 1 if left_matches else 2
        lookahead *= 1 if right_matches else 2
    parts = [
        left.ids[: len(left.ids) - len(tail.ids) + prefix_len],
        window[prefix_len : len(window) - suffix_len],
        right.ids[len(head.ids) - suffix_len :],
    ]
    return EncodedText(left.text + right.text, np.concatenate(parts))


def _matches_window_tokens(
    half: EncodedText, context: EncodedText, n_unchanged: int
) -> bool:
    """Check that ``half``, read from the boundary, matches ``context``, its side of the window.

    The match must cover every token that the merge changes plus a few of the ``n_unchanged`` ones.
    A context of only combining marks is not enough: it omits the base letter they may compose with.
    """
    if len(context.text) == len(half.text):
        return True
    min_match_len = len(context.ids) - n_unchanged + _MIN_MATCHING_TOKENS
    has_base_char = any(
        not unicodedata.category(char).startswith("M") for char in context.text
    )
    return (
        has_base_char and _common_prefix_length(half.ids, context.ids) >= min_match_len
    )


def _reverse_tokens(encoded: EncodedText) -> EncodedText:
    return encoded._replace(ids=encoded.ids[::-1])


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    length = min(len(a), len(b))
    return int(np.append(a[:length] != b[:length], True).argmax())


def _encode(tokenizer: Tokenizer, text: str) -> EncodedText:
    return EncodedText(
        text, np.array(tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID)
    )


def _encode_batch(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    """Encode texts independently, batching many into each tokenizer call."""
    ids = [np.zeros(0, TOKEN_ID)]
    counts = [np.zeros(0, np.int64)]
    for batch in split_by_size(np.fromiter(map(len, texts), np.int64), _CHARS_PER_CALL):
        encoding = tokenizer.encode(
            texts[batch], is_pretokenized=True, add_special_tokens=False
        )
        text_ids = np.array(encoding.word_ids, np.int64)
        ids.append(np.array(encoding.ids, TOKEN_ID))
        counts.append(np.bincount(text_ids, minlength=batch.stop - batch.start))
    return pa.ListArray.from_arrays(
        lengths_to_bounds(np.concatenate(counts)), np.concatenate(ids)
    )


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    """Check whether an end-of-word suffix replaces whitespace, which allows per-word caching."""
    if not getattr(tokenizer.model, "end_of_word_suffix", None):
        return False
    per_word_ids = _encode_batch(tokenizer, _WHITESPACE_PROBE.split()).values.to_numpy()
    return np.array_equal(per_word_ids, _encode(tokenizer, _WHITESPACE_PROBE).ids)
