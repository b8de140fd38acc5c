"""Brute-force reference implementations that compute each operator's expected output from (id, text) rows."""

import math
import re
from collections import Counter

import xxhash


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def windows(sequence, size):
    return [
        tuple(sequence[start : start + size])
        for start in range(len(sequence) - size + 1)
    ]


def rank(doc_id):
    return math.inf if doc_id is None else doc_id


def contiguous_spans(positions):
    starts, ends = (
        sorted(pos for pos in positions if pos + step not in positions)
        for step in (-1, 1)
    )
    return [(start, end + 1) for start, end in zip(starts, ends)]


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def contamination(rows, items, window=13):
    """Yield each document's ID, word count, matched spans and matched benchmark item IDs."""
    item_ids_by_ngram = {}
    for item_id, text in items:
        if size := min(window, len(plain_words(text))):
            for ngram in windows(plain_words(text), size):
                item_ids_by_ngram.setdefault(ngram, set()).add(
                    "" if item_id is None else str(item_id)
                )
    for doc_id, text in rows:
        tokens = plain_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(windows(tokens, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(tokens), contiguous_spans(matched_positions), sorted(
            matched_ids
        )


def without_repeated_passages(rows, window=13):
    """Yield each document's ID, word count, removed word count and remaining text."""
    min_rank = {}
    for doc_id, text in rows:
        for ngram in windows(words(text), window):
            min_rank[ngram] = min(min_rank.get(ngram, math.inf), rank(doc_id))
    for doc_id, text in rows:
        tokens = words(text)
        starts = [
            start
            for start, ngram in enumerate(windows(tokens, window))
            if min_rank[ngram] < rank(doc_id)
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        yield doc_id, len(tokens), len(removed), " ".join(
            word for pos, word in enumerate(tokens) if pos not in removed
        )


def remove_repeated_lines(rows, min_lines=1, line_bytes=100):
    """Yield each document's ID, removed line count and remaining text."""

    def find_line_runs(text):
        """Return qualifying runs of up to ``max(min_lines, 2)`` lines; longer runs are overlapping chains of these."""
        numbered_lines = [
            (line_no, line)
            for line_no, line in enumerate((text or "").split("\n"))
            if words(line)
        ]
        return [
            (tuple(line for _, line in run), run[0][0], run[-1][0] + 1)
            for size in range(1, max(min_lines, 2) + 1)
            for run in windows(numbered_lines, size)
            if sum(math.ceil(len(line.encode()) / line_bytes) for _, line in run)
            >= min_lines
        ]

    first_seen = {}
    for doc_id, text in rows:
        for lines, start, _ in find_line_runs(text):
            first_seen[lines] = min(
                first_seen.get(lines, (math.inf, math.inf)), (rank(doc_id), start)
            )
    for doc_id, text in rows:
        duplicates = [
            range(start, end)
            for lines, start, end in find_line_runs(text)
            if first_seen[lines] < (rank(doc_id), start)
        ]
        removed = set().union(*duplicates)
        remaining = text and "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"))
            if line_no not in removed
        )
        yield doc_id, len(removed), remaining


def without_repeated_strings(rows, length=400):
    """Yield each document's ID, removed spans and remaining bytes."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed, span_end = set(), 0
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                removed.update(range(max(start, span_end), span_end := start + length))
        yield doc_id, contiguous_spans(removed), bytes(
            byte for pos, byte in enumerate(text) if pos not in removed
        )


def simhash(text, size=3):
    tokens = words(ascii_lower(text))
    shingles = windows(tokens, min(size, len(tokens))) if tokens else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_groups(fingerprints, distance):
    """Map each fingerprint to its connected component, linking fingerprints within Hamming ``distance``."""
    groups = []
    for value in set(fingerprints):
        neighbors = [
            group
            for group in groups
            if any((value ^ other).bit_count() <= distance for other in group)
        ]
        groups = [group for group in groups if group not in neighbors] + [
            frozenset({value}.union(*neighbors))
        ]
    return {value: group for group in groups for value in group}


def text_statistics(text):
    """Return the counts of words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(windows(tokens, 3))
    repeated = {
        start + offset
        for start, ngram in enumerate(windows(tokens, 3))
        if counts[ngram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def base_personal_data(text):
    """Return the kind, start and end of each PII span, ordered by start."""

    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(digits):
        return (
            sum(
                sum(divmod(digit * (1 + pos % 2), 10))
                for pos, digit in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
