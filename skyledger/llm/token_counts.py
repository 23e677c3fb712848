"""Linear-time WordPiece token counting with the LinMaxMatch automaton (Song et al., 2021)."""

from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from skyledger.llm.arrays import lengths_to_bounds
from skyledger.llm.frames import Passthrough, text_of, limit_arrow_batch_size
from skyledger.llm.vocabulary import WordCache

CONTINUATION_PREFIX = "##"
MAX_VOCABULARY_CHARS = 5_000_000

_WORD_START, _INSIDE_WORD, _NO_STATE = 0, 1, -1
_UNKNOWN = -1
_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown_words")

# Per state: transitions by character, the failure link, and the number of tokens that link emits.
Automaton = tuple[list[dict[str, int]], list[int], list[int]]


def count_tokens(documents: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown_words`` using greedy longest matching.

    Words are split on ASCII whitespace and may be of any length. ``vocabulary`` holds WordPiece
    tokens, with ``##`` marking continuation pieces. A word that cannot be fully matched counts as
    one unknown token. No shuffle is required.

    Rows are counted independently, and null or empty texts get zero counts. Existing columns with
    the output names are overwritten. Empty input produces an empty result.
    """
    limit_arrow_batch_size(documents.sparkSession)
    automaton = documents.sparkSession.sparkContext.broadcast(
        build_automaton(vocabulary)
    )

    @F.arrow_udf(", ".join(f"{name} long" for name in _COUNT_COLUMNS))
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = WordCache(partial(_count_pieces, automaton.value))
        for texts in batches:
            per_word = cache(texts)
            token_counts, offsets = (
                per_word.values.to_numpy(),
                per_word.offsets.to_numpy(),
            )
            metrics = (
                token_counts != 0,
                np.abs(token_counts),
                token_counts == _UNKNOWN,
            )
            totals = [np.diff(lengths_to_bounds(metric)[offsets]) for metric in metrics]
            yield pa.StructArray.from_arrays(totals, _COUNT_COLUMNS)
        cache.close()

    passthrough = Passthrough(documents, counts=count_tokens_udf(text_of()))
    return passthrough.restore(
        passthrough.rows.select("*", "counts.*"), *_COUNT_COLUMNS
    )


def load_word_pieces(sentencepiece_file: str) -> list[str]:
    """Load a SentencePiece vocabulary as WordPiece tokens.

    Single-character pieces may also start a word.
    """
    model = SentencePieceProcessor(model_file=sentencepiece_file)
    pieces = []
    for piece_id in range(len(model)):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        if piece.startswith("\N{LOWER ONE EIGHTH BLOCK}"):
            pieces.append(piece[1:])
        else:
            pieces += (
                [CONTINUATION_PREFIX + piece, piece]
                if len(piece) == 1
                else [CONTINUATION_PREFIX + piece]
            )
    return list(dict.fromkeys(filter(None, pieces)))


def build_automaton(vocabulary: Iterable[str]) -> Automaton:
    """Build the vocabulary trie, then compute failure links and pop counts breadth-first.

    When no transition matches, greedy matching would pop tokens off the front of the state's string
    until the remainder is a valid state. The failure link points directly to that state, which
    avoids backtracking.
    """
    vocabulary = list(filter(None, vocabulary))
    if sum(map(len, vocabulary)) > MAX_VOCABULARY_CHARS:
        raise ValueError("The vocabulary is too large to be sent to every task")
    transitions: list[dict[str, int]] = [{}, {}]
    terminal_states = set()

    def insert(state: int, chars: str) -> None:
        for char in chars:
            if char not in transitions[state]:
                transitions[state][char] = len(transitions)
                transitions.append({})
            state = transitions[state][char]
        terminal_states.add(state)

    for piece in vocabulary:
        if piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX:
            insert(_INSIDE_WORD, piece.removeprefix(CONTINUATION_PREFIX))
        else:
            insert(_WORD_START, piece)

    failure_links = [_NO_STATE] * len(transitions)
    pop_counts = [0] * len(transitions)
    queue = deque([_WORD_START, _INSIDE_WORD])
    while queue:
        parent = queue.popleft()
        for char, state in transitions[parent].items():
            queue.append(state)
            if state in terminal_states:
                failure_links[state], pop_counts[state] = _INSIDE_WORD, 1
                continue
            fallback = failure_links[parent]
            n_tokens = pop_counts[parent]
            while fallback != _NO_STATE and char not in transitions[fallback]:
                fallback, n_tokens = (
                    failure_links[fallback],
                    n_tokens + pop_counts[fallback],
                )
            if fallback != _NO_STATE:
                failure_links[state], pop_counts[state] = (
                    transitions[fallback][char],
                    n_tokens,
                )
    return transitions, failure_links, pop_counts


def _count_pieces(automaton: Automaton, words: list[str]) -> pa.Array:
    transitions, failure_links, pop_counts = automaton

    def count_word_tokens(word: str) -> int:
        state, n_tokens = _WORD_START, 0
        for char in word:
            while (next_state := transitions[state].get(char)) is None:
                state, n_tokens = failure_links[state], n_tokens + pop_counts[state]
                if state == _NO_STATE:
                    return _UNKNOWN
            state = next_state
        while state > _INSIDE_WORD:
            state, n_tokens = failure_links[state], n_tokens + pop_counts[state]
        return _UNKNOWN if state == _NO_STATE else n_tokens

    return pa.array(map(count_word_tokens, words), pa.int32())
