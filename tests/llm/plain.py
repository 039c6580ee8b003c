"""Brute-force reference implementations of the operators, written to be easy to verify."""

import os
import re
from collections import Counter
from collections.abc import Callable, Iterable
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

from saleclock.llm.jobs import TOKENIZER


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def similar(a: set, b: set, threshold_pct: int = 75) -> bool:
    return bool(a and b) and 100 * len(a & b) >= threshold_pct * (
        len(a) + len(b) - len(a & b)
    )


def find_edges(items: dict, predicate: Callable) -> list[tuple]:
    return [(a, b) for a, b in combinations(items, 2) if predicate(items[a], items[b])]


def connected_components(nodes: Iterable, edges: list[tuple]) -> dict:
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_repeated_spans(
    texts: list[str | None], window: int
) -> list[list[tuple[int, int]]]:
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        c[i : i + window] for c in encoded_texts for i in range(len(c) - window + 1)
    )

    def find_spans(content: bytes) -> list[tuple[int, int]]:
        mask = bytearray(len(content))
        for i in range(len(content) - window + 1):
            if window_counts[content[i : i + window]] > 1:
                mask[i : i + window] = b"x" * window
        return [match.span() for match in re.finditer(b"x+", mask)]

    return [find_spans(content) for content in encoded_texts]


def quality_counts(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_indices = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_indices),
    }


@cache
def tokenizer(name: str = TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_ids(text: str | None, name: str = TOKENIZER) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids
