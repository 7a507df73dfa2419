"""Heuristic quality rules: configurable thresholds compiled into a single projection of built-in functions.

There are no shuffles or UDFs, so the cost is one scan of the texts.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostsieve.functions.expressions import evaluate_once
from hostsieve.llm.documents import WORD_PATTERN, text_or_empty


@dataclass(frozen=True)
class QualityRule:
    """A text passes if the `count` metric, divided by the `per` metric if set, is within [`least`, `most`]."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


RULES = (
    QualityRule("length", "n_words", least=50),
    QualityRule("repeated_words", "n_repeat_words", per="n_words", most=0.5),
    QualityRule("word_length", "word_chars", per="n_words", least=3, most=10),
    QualityRule("symbols", "n_symbols", per="n_words", most=0.1),
    QualityRule("capitals", "n_capitals", per="word_chars", most=0.4),
    QualityRule("stop_words", "n_stop_words", per="n_words", least=0.02),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", most=0.4),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    QualityRule("cut_off_lines", "n_cut_off_lines", per="n_lines", most=0.3),
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to a in is that it for was on with as be by have".split(),
    *"der die das und in den von zu mit ist des sich auf für nicht ein eine".split(),
    *"de la le et les des en un du une que est pour qui dans par".split(),
    *"de la que el en y los del se las por un para con no una".split(),
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_PATTERN = r"\A\s*[-*•‣◦]\s"
REPEAT_WINDOW = 3

_WHITE_SPACE = " \t\n\v\f\r"
# Number of low bits in an n-gram's sort key that store its start offset. The high bits store its hash.
_START_BITS = 31


def check_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return `doc_id`, the `text_counts` metrics, `failed_rules` and `kept` (no rule failed) for each row.

    Rows are evaluated independently, including duplicates and rows with a null id. All counts are 0
    for a null or empty text, so it passes every ratio rule and fails on length. Other columns are
    not read, and empty input returns no rows.
    """
    counts_df = docs.select(
        "doc_id", text_counts(text_or_empty(), stop_words).alias("counts")
    )
    failed = _failed_rules(F.col("counts"), rules)
    return counts_df.select(
        "doc_id",
        "counts.*",
        failed.alias("failed_rules"),
        (F.size(failed) == 0).alias("kept"),
    )


def filter_by_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass `check_rules`, with all their columns."""
    failed = evaluate_once(
        text_counts(text_or_empty(), stop_words),
        lambda counts: _failed_rules(counts, rules),
    )
    return docs.filter(F.size(failed) == 0)


def text_counts(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Return a struct of the metrics that rules can reference. Lines without words are not counted."""
    stop_word_variants = sorted(
        {*stop_words, *(word.capitalize() for word in stop_words)}
    )

    def build_counts(parsed: Column) -> Column:
        words, lines = parsed.words, parsed.lines
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(BULLET_PATTERN))
            ),
            "n_cut_off_lines": F.size(F.filter(lines, _ends_in_ellipsis)),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in metrics.items()]
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return evaluate_once(
        F.struct(all_words.alias("words"), lines_with_words.alias("lines")),
        build_counts,
    )


def _failed_rules(counts: Column, rules: Sequence[QualityRule]) -> Column:
    def is_violated(rule: QualityRule) -> Column:
        numerator = counts[rule.count]
        denominator = counts[rule.per] if rule.per else F.lit(1)
        ratio = F.try_divide(numerator, denominator)
        return (ratio < F.lit(rule.least)) | (ratio > F.lit(rule.most))

    return F.array_compact(
        F.array(*[F.when(is_violated(rule), rule.name) for rule in rules]).cast(
            "array<string>"
        )
    )


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(_WHITE_SPACE))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Integers sort much faster than strings, so n-grams are sorted by hash first. Only those that
    share a hash are built as strings and compared.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def encode_key(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*ngram_at(start)), _START_BITS).bitwiseOR(start)

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(2**_START_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("spelled"), start.alias("start")
        )

    keys = F.transform(F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), encode_key)
    candidates = _filter_shared_prefix(keys, lambda key: F.shiftright(key, _START_BITS))
    starts = _filter_shared_prefix(
        F.transform(candidates, decode_key), lambda ngram: ngram.spelled
    ).start
    positions = F.transform(
        starts, lambda start: F.sequence(start, start + REPEAT_WINDOW - 1)
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, F.size(F.array_distinct(F.flatten(positions)))
    ).otherwise(0)


def _filter_shared_prefix(
    items: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the items that share a prefix with another item, by sorting and comparing adjacent items."""

    def filter_sorted(sorted_items: Column) -> Column:
        def matches_adjacent(item: Column, index: Column) -> Column:
            return get_prefix(item).isin(
                *[get_prefix(F.get(sorted_items, index + offset)) for offset in (-1, 1)]
            )

        return F.filter(sorted_items, matches_adjacent)

    return evaluate_once(F.sort_array(items), filter_sorted)
