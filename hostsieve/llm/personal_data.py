"""Detect and redact personal data (PII) by bootstrapping context patterns.

Well-formed email addresses, IP addresses, card numbers and phone numbers are the seeds. The words around
them form patterns, and every identifier-like token in such a context is an instance of the pattern.
Confidence is propagated iteratively through this graph: a pattern is trusted for a kind if its known
instances are numerous and of that kind. Its unlabelled instances inherit its confidence and support
further patterns in the next round. These rounds don't rescan the texts. If any pattern is trusted
at the end, a second scan applies it to the tokens that don't look like identifiers.
"""

from collections import defaultdict
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostsieve.llm.documents import deduplicate_by_id, join_aggregate
from hostsieve.llm.identifiers import (
    KINDS,
    adjacent_word,
    extract_context_patterns,
    build_context_regex,
    context_words,
    find_plain_tokens,
    find_seeds_and_candidates,
)
from hostsieve.llm.shuffle_files import checkpoint_and_free
from hostsieve.llm.words import counts_to_bounds, map_texts
from hostsieve.runtime import checkpoint

MIN_CONFIDENCE = 0.7

# Terms in the confidence denominator: a small weight per unlabelled instance, and a smoothing pseudocount per pattern.
_UNKNOWN_WEIGHT, _DOUBT = 0.25, 2.0
# A regex with more patterns than this may overflow the engine's cache, so texts are prefiltered by their words instead.
_MAX_SEARCH_PATTERNS = 200
_MENTIONS_SCHEMA = (
    "doc_id long, start int, end int, kind string, value string, patterns array<string>"
)
_FINDING_COLUMNS = ["doc_id", "start", "end", "kind", "confidence"]


def find_personal_data(
    docs: DataFrame, confidence: float = MIN_CONFIDENCE, max_rounds: int | None = None
) -> DataFrame:
    """Return each document's PII `spans` (`kind`, `start`, `end`, `confidence`, `seed` flag), sorted by kind and start.

    Offsets are in code points, and `end` is exclusive. A discovered identifier is reported wherever it
    occurs, even outside the pattern that found it. A token that doesn't look like an identifier
    may be an ordinary word elsewhere, so it is reported only where it matches a trusted pattern.
    Iteration stops when a round discovers nothing; `max_rounds`, if given, limits the number of hops
    from a seed. A document without findings, such as an empty one, has no spans.
    See `hostsieve.llm` for how other edge-case rows are handled.
    """
    docs = deduplicate_by_id(docs).select("doc_id", "text")
    mentions = checkpoint(
        _with_instance_hash(map_texts(docs, _extract_mentions, _MENTIONS_SCHEMA))
    )
    seeds = mentions.filter(F.col("kind").isNotNull()).withColumns(
        {"confidence": F.lit(1.0), "seed": F.lit(True)}
    )

    known_instances, trusted_patterns = _bootstrap(
        mentions, seeds, confidence, max_rounds
    )
    discovered = (
        mentions.filter(F.col("kind").isNull())
        .drop("kind")
        .join(known_instances, "instance")
    )
    discovered = discovered.select(_FINDING_COLUMNS).union(
        _find_plain_tokens(docs, trusted_patterns, confidence)
    )
    findings = seeds.select(*_FINDING_COLUMNS, "seed").union(
        discovered.withColumn("seed", F.lit(False))
    )

    span = F.struct("kind", "start", "end", "confidence", "seed").alias("span")
    sortable_span = F.struct(F.array_position(F.lit(list(KINDS)), F.col("kind")), span)
    spans = findings.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(sortable_span)).span.alias("spans")
    )
    return (
        docs.select("doc_id")
        .join(spans, "doc_id", "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
    )


def redact(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the documents with each span from `find_personal_data` replaced by a placeholder such as '[EMAIL]'.

    Overlapping spans share the first span's placeholder. Texts without spans, including nulls, are unchanged.
    """
    text = F.col("row.text")
    sorted_spans = F.sort_array(
        F.transform("spans", lambda span: F.struct(span.start, span.alias("span")))
    ).span

    def redact_span(acc: Column, span: Column) -> Column:
        with_placeholder = F.concat(
            F.substr(text, acc.end + 1, span.start - acc.end),
            F.printf(F.lit("[%S]"), span.kind),
        )
        suffix = F.when(span.start >= acc.end, with_placeholder).otherwise("")
        return F.struct(
            F.concat(acc.text, suffix).alias("text"),
            F.greatest(acc.end, span.end).alias("end"),
        )

    initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    redacted = F.aggregate(
        sorted_spans,
        initial,
        redact_span,
        lambda acc: F.concat(acc.text, F.substr(text, acc.end + 1)),
    )
    rows = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
    rows = rows.join(findings.filter(F.size("spans") > 0), "doc_id", "left")
    return rows.select(
        F.col("row").withField("text", F.coalesce(redacted, text)).alias("row")
    ).select("row.*")


def _extract_mentions(rows: pa.RecordBatch) -> list[tuple]:
    mentions = []
    for row in rows.filter(
        pc.match_substring_regex(rows["text"], "[0-9@]")
    ).to_pylist():
        text = row["text"]
        for kind, span in find_seeds_and_candidates(text):
            mentions.append(
                (
                    row["doc_id"],
                    *span,
                    kind,
                    text[slice(*span)],
                    extract_context_patterns(text, span),
                )
            )
    return mentions


def _with_instance_hash(mentions: DataFrame) -> DataFrame:
    return mentions.withColumn("instance", F.xxhash64(F.lower("value"))).drop("value")


def _bootstrap(
    mentions: DataFrame, seeds: DataFrame, confidence: float, max_rounds: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return the `kind` and `confidence` of each seed or discovered `instance`, and the last round's trusted patterns."""
    # Deduplicate edges so that repeated copies of a sentence count as evidence only once.
    edges = checkpoint(
        mentions.select(F.explode("patterns").alias("pattern"), "instance").distinct()
    )
    known_instances = checkpoint(_select_best_kind(seeds, "instance"))
    trusted_patterns = _pattern_confidence(
        edges.join(known_instances, "instance")
    ).limit(0)
    for _ in count() if max_rounds is None else range(max_rounds):
        graph = edges.join(known_instances, "instance", "left")
        trusted_patterns = checkpoint_and_free(
            _pattern_confidence(graph).filter(F.col("confidence") >= confidence)
        )
        unlabelled_edges = graph.filter(F.col("kind").isNull()).select(
            "pattern", "instance"
        )
        discovered = checkpoint(
            _select_best_kind(
                unlabelled_edges.join(trusted_patterns, "pattern"), "instance"
            )
        )
        if discovered.isEmpty():
            break
        known_instances = known_instances.union(discovered)
    return known_instances, trusted_patterns


def _find_plain_tokens(
    docs: DataFrame, trusted_patterns: DataFrame, confidence: float
) -> DataFrame:
    """Find the plain (non-identifier) tokens that match trusted patterns.

    Patterns are first rescored with these tokens as unlabelled instances, which filters out generic ones like 'on _'.
    """
    mentions = checkpoint(
        _extract_plain_mentions(
            docs, [row.pattern for row in trusted_patterns.select("pattern").collect()]
        )
    )
    counts = mentions.groupBy("pattern").agg(
        F.count_distinct("instance").alias("tokens")
    )
    score = F.round(
        F.col("support") / (F.col("instances") + _UNKNOWN_WEIGHT * F.col("tokens")), 9
    )
    rescored = (
        trusted_patterns.join(counts, "pattern")
        .withColumn("confidence", score)
        .filter(F.col("confidence") >= confidence)
    )
    return _select_best_kind(
        join_aggregate(mentions, rescored, "pattern"), "doc_id", "start", "end"
    )


def _extract_plain_mentions(docs: DataFrame, patterns: list[str]) -> DataFrame:
    """Return one row per plain token occurrence and matching pattern in `patterns`."""
    regex = (
        build_context_regex(patterns) if len(patterns) <= _MAX_SEARCH_PATTERNS else None
    )
    pattern_set = set(patterns)
    adjacent_words = set(map(adjacent_word, patterns))
    by_longest_word = defaultdict(list)
    for words in map(context_words, patterns):
        by_longest_word[max(words, key=len)].append(words)

    def has_pattern_words(text: str) -> bool:
        words = context_words(text)
        return any(
            required <= words
            for word in words
            for required in by_longest_word.get(word, ())
        )

    def select_candidate_chunks(texts: pa.Array) -> list[dict[int, str]]:
        if regex:
            return _find_matching_lines(regex, texts)
        return [
            {0: text} if has_pattern_words(text) else {} for text in texts.to_pylist()
        ]

    def scan_batch(rows: pa.RecordBatch) -> list[tuple]:
        mentions = []
        for doc_id, text, chunks in zip(
            rows["doc_id"].to_pylist(),
            rows["text"],
            select_candidate_chunks(rows["text"]),
        ):
            matches = [
                (doc_id, offset + start, offset + end, chunk[start:end], pattern)
                for offset, chunk in chunks.items()
                for start, end in find_plain_tokens(chunk, adjacent_words)
                for pattern in pattern_set.intersection(
                    extract_context_patterns(chunk, (start, end))
                )
            ]
            # A context may be truncated mid-word, so a match alone doesn't prove that the text contains a pattern's words.
            if matches and (
                any(map(has_pattern_words, chunks.values()))
                or has_pattern_words(text.as_py())
            ):
                mentions += matches
        return mentions

    schema = "doc_id long, start int, end int, value string, pattern string"
    return _with_instance_hash(
        map_texts(docs if patterns else docs.limit(0), scan_batch, schema)
    )


def _find_matching_lines(regex: str, texts: pa.Array) -> list[dict[int, str]]:
    """Return each text's lines that match `regex` case-insensitively, keyed by start offset."""
    matches = [{} for _ in range(len(texts))]
    text_indices = pc.indices_nonzero(
        pc.match_substring_regex(texts, regex, ignore_case=True)
    )
    split_texts = pc.split_pattern(texts.take(text_indices), "\n")
    lines = split_texts.flatten()
    parent_indices = split_texts.value_parent_indices()
    starts = counts_to_bounds(pc.utf8_length(lines).to_numpy() + 1)
    starts = starts[:-1] - starts[split_texts.offsets.take(parent_indices)]
    table = pa.table(
        {"place": text_indices.take(parent_indices), "start": starts, "line": lines}
    )
    for row in table.filter(
        pc.match_substring_regex(lines, regex, ignore_case=True)
    ).to_pylist():
        matches[row["place"]][row["start"]] = row["line"]
    return matches


def _pattern_confidence(graph: DataFrame) -> DataFrame:
    """Return each pattern's best-supported kind and its confidence: support divided by the weighted instance count."""
    supports = [
        F.struct(
            F.sum(F.when(F.col("kind") == kind, F.col("confidence"))).alias("support"),
            F.lit(kind).alias("kind"),
        )
        for kind in KINDS
    ]
    weighted_count = (
        F.count("kind") + _UNKNOWN_WEIGHT * F.count_if(F.col("kind").isNull()) + _DOUBT
    )
    patterns = graph.groupBy("pattern").agg(
        F.greatest(*supports).alias("best"), weighted_count.alias("instances")
    )
    score = F.round(F.col("best.support") / F.col("instances"), 9)
    return patterns.select(
        "pattern", "best.kind", "best.support", "instances", score.alias("confidence")
    )


def _select_best_kind(candidates: DataFrame, *keys: str) -> DataFrame:
    best = candidates.groupBy(*keys).agg(
        F.max(F.struct("confidence", "kind")).alias("best")
    )
    return best.select(*keys, "best.kind", "best.confidence")
