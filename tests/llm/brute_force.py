"""Brute-force reference implementations of the corpus operators, for small inputs."""

import hashlib
import re
from collections import Counter
from itertools import combinations

Texts = dict[int, str | None]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def format_spans(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def compute_word_stats(text: str | None) -> tuple[int, int, int, int, int, bool]:
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)``."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(sliding_windows(words, 5))
    starts = [
        start
        for start, window in enumerate(sliding_windows(words, 5))
        if counts[window] > 1
    ]
    n_repeated = len({start + offset for start in starts for offset in range(5)})
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeated,
        len(words) < 10 or 100 * n_repeated > 20 * len(words),
    )


def without_repeats(texts: Texts, width: int) -> list[tuple[int, int, int, str]]:
    """Remove repeated n-grams and return (ID, word count, removed count, remaining text) rows."""
    counts = Counter(
        w for text in texts.values() for w in sliding_windows(split_words(text), width)
    )
    rows = []
    for doc_id, text in texts.items():
        words = split_words(text)
        starts = [
            start
            for start, window in enumerate(sliding_windows(words, width))
            if counts[window] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        indent, *separators = re.split(r"[^\x20\x09-\x0D]+", text or "")
        remaining_text = indent + "".join(
            words[i] + sep
            for i, sep in enumerate(separators)
            if i not in removed_positions
        )
        rows.append((doc_id, len(words), len(removed_positions), remaining_text))
    return rows


def find_near_duplicates(
    texts: Texts, width: int, threshold_pct: int = 80
) -> list[tuple[int, int, int, bool]]:
    """Group documents into connected components by the Jaccard similarity of their shingles.

    Returns ``(doc_id, n_shingles, component_id, kept)`` rows. The component ID is the smallest
    document ID in the component, and only that document is kept.
    """
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(lower(text))
        shingles[doc_id] = (
            set(sliding_windows(words, min(width, len(words)))) if words else set()
        )
    components = {doc_id: doc_id for doc_id in texts}
    for (left_id, left_set), (right_id, right_set) in combinations(shingles.items(), 2):
        min_size, max_size = sorted((len(left_set), len(right_set)))
        if (
            components[left_id] != components[right_id]
            and min_size
            and 100 * min_size >= threshold_pct * max_size
        ):
            if 100 * len(left_set & right_set) >= threshold_pct * len(
                left_set | right_set
            ):
                min_id, max_id = sorted((components[left_id], components[right_id]))
                components = {
                    doc_id: min_id if old_id == max_id else old_id
                    for doc_id, old_id in components.items()
                }
    return [(i, len(shingles[i]), components[i], components[i] == i) for i in texts]


def find_contaminated_words(
    texts: Texts, items: list[tuple[object, str | None]], width: int = 10
) -> list[tuple[int, int, list[int], list[str]]]:
    """Return (ID, word count, contaminated word positions, matching benchmark item IDs) rows."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    ngram_index: dict[tuple[str, ...], set[str]] = {}
    for item_id, text in items:
        tokens = tokenize(text)
        for window in (
            sliding_windows(tokens, min(width, len(tokens))) if tokens else []
        ):
            ngram_index.setdefault(window, set()).update(
                [] if item_id is None else [str(item_id)]
            )
    sizes, rows = set(map(len, ngram_index)), []
    for doc_id, text in texts.items():
        tokens = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for size in sizes:
            for start, window in enumerate(sliding_windows(tokens, size)):
                if window in ngram_index:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= ngram_index[window]
        rows.append((doc_id, len(tokens), sorted(hit_positions), sorted(matched_ids)))
    return rows


def find_secret_matches(text: str | None) -> list[tuple[str, int, int]]:
    """Return the spans that match the fixed secret patterns, sorted by start offset."""
    text = text or ""
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def find_validated_pii(text: str | None) -> list[tuple[str, int, int]]:
    """Return the spans that match the strict PII patterns and pass validation, grouped by kind."""

    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value: str) -> bool:
        luhn_digits = [
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(extract_digits(value)[::-1])
        ]
        return 13 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": ("[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted sequence lengths produced by best-fit decreasing bin packing."""
    bin_loads: list[int] = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in bin_loads if load + length <= capacity]
        if candidates:
            bin_loads[bin_loads.index(max(candidates))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)
