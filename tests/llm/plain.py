"""Naive pure-Python reference implementations used to verify the corpus operators."""

import re
from collections import Counter, defaultdict
from itertools import accumulate, combinations, groupby


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def word_ngrams(words: list, n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    groups = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    runs = ([position for _, position in run] for _, run in groups)
    return [(run[0], run[-1] + 1) for run in runs]


def compute_quality_metrics(text: str | None) -> tuple:
    """Compute the quality metrics of a text.

    Returns the counts of words, word characters, symbols, duplicate lines and words in repeated
    trigrams, and whether the text fails the base quality rules.
    """
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngram_counts = Counter(ngrams := word_ngrams(words, 3))
    repeated = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def remove_duplicate_spans(
    texts: list[str | None], window: int
) -> list[tuple[list, bytes]]:
    """Deduplicate substrings in input order and return each text's removed spans and remaining bytes."""
    seen, results = set(), []
    for text in texts:
        content, spans = (text or "").encode(), []
        for start in range(len(content) - window + 1):
            if (substring := content[start : start + window]) not in seen:
                seen.add(substring)
            elif spans and spans[-1][1] >= start:
                spans[-1] = (spans[-1][0], start + window)
            else:
                spans.append((start, start + window))
        offsets = [0, *(offset for span in spans for offset in span), len(content)]
        results.append(
            (spans, b"".join(content[a:b] for a, b in zip(offsets[::2], offsets[1::2])))
        )
    return results


def get_text_outside_spans(text: str | None, spans: list[tuple[int, int]]) -> str:
    """Return the text without the characters that overlap any of the byte spans."""
    text, removed = text or "", {offset for span in spans for offset in range(*span)}
    offsets = list(accumulate((len(char.encode()) for char in text), initial=0))
    byte_ranges = map(range, offsets, offsets[1:])
    return "".join(
        char
        for char, byte_range in zip(text, byte_ranges)
        if removed.isdisjoint(byte_range)
    )


def jaccard_components(
    texts: dict[int, str | None], shingle_size: int, threshold_pct: int
) -> dict[int, tuple]:
    """Map each document ID to its shingle count and the smallest ID in its connected component."""
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        words = split_on_whitespace(ascii_lower(text))
        shingles[doc_id] = (
            set(word_ngrams(words, min(shingle_size, len(words)))) if words else set()
        )
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    parent = {doc_id: doc_id for doc_id in texts}

    def find_root(doc_id: int) -> int:
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    for (a, b), num_shared in overlaps.items():
        if 100 * num_shared >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - num_shared
        ):
            min_root, max_root = sorted([find_root(a), find_root(b)])
            parent[max_root] = min_root
    return {doc_id: (len(shingles[doc_id]), find_root(doc_id)) for doc_id in texts}


def compute_contamination(
    texts: list[str | None], benchmark_items: list[tuple]
) -> list[tuple]:
    """Compute each text's n-gram overlap with the benchmark items.

    Each result holds the word count, matched spans, matched word count, matched item IDs and
    whether the text is contaminated.
    """

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := tokenize(text):
            for item_ngram in word_ngrams(words, min(13, len(words))):
                ngram_index[item_ngram].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    results = []
    for words in map(tokenize, texts):
        matched, item_ids = set(), set()
        for n in ngram_sizes:
            for start, ngram in enumerate(word_ngrams(words, n)):
                if ngram in ngram_index:
                    matched.update(range(start, start + n))
                    item_ids |= ngram_index[ngram]
        is_contaminated = bool(matched) and 20 * len(matched) >= len(words)
        results.append(
            (
                len(words),
                positions_to_spans(matched),
                len(matched),
                sorted(item_ids - {None}),
                is_contaminated,
            )
        )
    return results
