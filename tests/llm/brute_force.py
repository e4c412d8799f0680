"""Brute-force reference implementations of the operators in plain Python."""

import re
from collections import Counter
from itertools import compress

import xxhash

from martflow.llm.documents import WORD


def remove_repeated_words(texts, size):
    seen = set()
    for text in texts:
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - size + 1):
            if (window := tuple(words[start : start + size])) in seen:
                removed.update(range(start, start + size))
            seen.add(window)
        yield [word for index, word in enumerate(words) if index not in removed], len(
            removed
        )


def remove_repeated_bytes(texts, size):
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        data[k : k + size] for data in contents for k in range(len(data) - size + 1)
    )
    for data in contents:
        keep_mask = bytearray(b"\1" * len(data))
        for start in range(len(data) - size + 1):
            if counts[data[start : start + size]] > 1:
                keep_mask[start : start + size] = bytes(size)
        yield bytes(compress(data, keep_mask)), [
            run.span() for run in re.finditer(b"\0+", keep_mask)
        ]


def without_passages(texts, n_bytes, n_words):
    contents = [(text or "").encode() for text in texts]
    windows = [
        list(zip(*(data.split()[k:] for k in range(n_words)))) for data in contents
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for data, doc_windows, (_, spans) in zip(
        contents, windows, remove_repeated_bytes(texts, n_bytes)
    ):
        words = list(re.finditer(WORD.encode(), data))
        keep_mask = bytearray(b"\1" * len(data))
        for index, window in enumerate(doc_windows):
            if counts[window] > 1:
                spans.append((words[index].start(), words[index + n_words - 1].end()))
        for start, stop in spans:
            keep_mask[start:stop] = bytes(stop - start)
        yield bytes(compress(data, keep_mask)).decode(errors="ignore"), bool(spans)


def compute_quality_signals(text):
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def signed(value):
    return int.from_bytes(value.to_bytes(8), signed=True)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[k : k + 3] for k in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    votes = [sum(h >> bit & 1 for h in hashes) for bit in range(64)]
    return signed(sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(hashes)))


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(components[node]) for node in nodes}


def passes_luhn(number):
    terms = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(number))
    )
    return sum(sum(divmod(term, 10)) for term in terms) % 10 == 0
