"""Shared tokenizer utilities: file path resolution and per-word result caching."""

import os
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc

_MEMO_BYTES = 32 << 20


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Applies a function to the words of each text, memoizing results in a size-bounded cache."""

    def __init__(self, compute_fn: Callable[[list[str]], pa.Array]):
        self._answer = compute_fn
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Split each text on ASCII whitespace and return per-word results. Words may be empty."""
        if self._words.nbytes + self._answers.nbytes > _MEMO_BYTES:
            self._forget()
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        encoded = words.flatten().dictionary_encode()
        cached_indices = pc.index_in(encoded.dictionary, self._words)
        is_new = cached_indices.is_null()
        new_words = encoded.dictionary.filter(is_new)
        new_indices = pc.add(
            pc.cumulative_sum(is_new.cast(pa.int32())), len(self._words) - 1
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._answers = pa.concat_arrays(
            [self._answers, self._answer(new_words.to_pylist())]
        )
        results = self._answers.take(pc.coalesce(cached_indices, new_indices)).take(
            encoded.indices
        )
        return pa.ListArray.from_arrays(words.offsets, results)

    def close(self) -> None:
        """Release the cache's memory, since the Python worker is reused for other tasks."""
        self._forget()
        pa.default_memory_pool().release_unused()

    def _forget(self) -> None:
        self._words, self._answers = pa.array([], pa.string()), self._answer([])
