"""Brute-force reference implementations of the corpus operators. Texts are keyed by document ID and may be None."""

import re
from collections import Counter, defaultdict
from itertools import combinations

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words, n):
    return list(zip(*[words[offset:] for offset in range(n)]))


def smallest_reachable(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if component_ids[edge[0]] != component_ids[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def near_duplicates(texts, percent=75):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words((text or "").encode().lower().decode())
        shingles[doc_id] = {
            " ".join(ngram) for ngram in word_ngrams(words, min(5, len(words)))
        }

    def is_similar(left, right):
        overlap = (
            len(left & right)
            if 100 * min(len(left), len(right)) >= percent * max(len(left), len(right))
            else 0
        )
        return overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap)

    component_ids = smallest_reachable(
        shingles,
        [
            pair
            for pair in combinations(shingles, 2)
            if is_similar(*map(shingles.get, pair))
        ],
    )
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    ]


def find_valid_pii_spans(text):
    def is_valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        if kind == "card":
            luhn_digits = "".join(
                str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits[::-1])
            )
            return 13 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        if kind == "ip":
            return all(float(octet) <= 255 for octet in value.split("."))
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def extract_context_patterns(text, start, end):
    before = re.findall(r"[^\W\d_]+", text[:start][-80:].split("\n")[-1].lower())
    after = re.findall(r"[^\W\d_]+", text[end:][:80].split("\n")[0].lower())
    return [
        " ".join([*before[len(before) - n_before :], "_", *after[:n_after]])
        for n_before, n_after in ((1, 0), (2, 0), (1, 1), (0, 2))
        if n_before <= len(before) and n_after <= len(after)
    ]


def tokenize_clauses(text):
    return re.findall(
        r"\w+(?:'\w+)?|[,\"“”„«».!?;\n]", (text or "").lower().replace("’", "'")
    )


def lexicon_lookup_keys(word):
    return [word, *(word[:length] + "*" for length in range(4, min(8, len(word))))]


def find_repeated_word_positions(texts, ngram_size=50):
    """Map document IDs to the word positions covered by an n-gram that also occurs in a document with a lower ID."""
    seen, repeated_positions = set(), defaultdict(set)
    for doc_id in sorted(texts):
        ngrams = word_ngrams(split_words(texts[doc_id]), ngram_size)
        for start in [start for start, ngram in enumerate(ngrams) if ngram in seen]:
            repeated_positions[doc_id].update(range(start, start + ngram_size))
        seen.update(ngrams)
    return dict(repeated_positions)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_word in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_word in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_word != target_word),
                )
            )
    return row[-1]


def mixing_targets(sizes, weights, budget, max_repeats=3):
    targets = {}
    while remaining_sources := [
        source for source in sizes if source not in targets and weights.get(source)
    ]:
        budget_per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining_sources
        )
        capped_sources = [
            source
            for source in remaining_sources
            if budget_per_weight * weights[source] > max_repeats * sizes[source]
        ]
        targets |= {source: max_repeats * sizes[source] for source in capped_sources}
        targets |= {
            source: budget_per_weight * weights[source]
            for source in remaining_sources
            if not capped_sources
        }
    return {source: targets.get(source, 0) for source in sizes}


def base_counts(text):
    """Count words, characters in words, symbols, duplicate lines, and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = word_ngrams(words, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
