"""Toxicity scoring based on the clauses matched by the grammar in `clause_grammar`.

Training has two stages. First, word and stem counts per class select candidate insults, which are
weighted by sparse regression. This keeps the other words of a heavily duplicated toxic text out of the
lexicon when an insult already explains its label. Second, a logistic calibration curve is fitted to map
a document's summed clause scores to a probability.

Scoring is a single pass without a shuffle. Only clauses with an insult or a violent term can score, so
a regex prefilter selects those clauses and the tokens of the rest are only counted.
"""

import re
import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostsieve.llm.clause_grammar import (
    CLAUSE_END,
    SEED_INSULTS,
    SLUR,
    WORD_TO_SYMBOL,
    VIOLENCE,
    WORD,
    ArcTable,
    build_abuse_grammar,
    score_clause,
)
from hostsieve.llm.documents import deduplicate_by_id
from hostsieve.llm.labels import sample_labelled_docs, sigmoid
from hostsieve.llm.words import map_texts, split_words
from hostsieve.runtime import checkpoint

MAX_EXAMPLES = 20_000

_CLAUSE_DELIMITERS = "".join(
    char for char, symbol in WORD_TO_SYMBOL.items() if symbol == CLAUSE_END
)
_PUNCTUATION = ',"“”„«»' + _CLAUSE_DELIMITERS
_TOKEN_PATTERN = re.compile(rf"\w+(?:'\w+)?|[{_PUNCTUATION}]")
# Word separators: non-word characters, and any apostrophe other than the first within a word.
_ASCII_SIGN = re.compile(rb"[^\w'\x80-\xff]")
_OTHER_SIGN = re.compile(r"[^\x00-\x7f\w]")
_LOOSE_APOSTROPHE = re.compile(r"'(?:(?<!\w')|(?!\w))")
_SECOND_APOSTROPHE = re.compile(r"('\w++)'")
# Translation tables: both map ASCII separators to spaces, and the second maps all other bytes to 'w'.
_WORD_TRANSLATION_TABLE = _ASCII_SIGN.sub(b" ", bytes(range(256)))
_MASK_TRANSLATION_TABLE = re.sub(b"[^ ]", b"w", _WORD_TRANSLATION_TABLE)
# Larger lexicons may overflow the regex engine's cache, so they skip the prefilter and look up every token.
_MAX_SEARCH_TERMS = 3_000
_STEM_LENGTHS = range(4, 8)
# Cap each entry's count per example so that one repetitive document can't get it classified as an insult.
_MAX_COUNT_PER_EXAMPLE = 3
# Candidate thresholds: the minimum count and share of an entry's occurrences that are in toxic examples.
_LEAST_TOXIC_COUNT, _LEAST_TOXIC_SHARE = 3, 0.4
# The log-odds that one insult of strength 1 adds in the regression, and the L1 and L2 penalties.
_LOG_ODDS_PER_INSULT = 3.0
_LASSO = 2.0
_RIDGE = 0.1
_LEAST_GAIN = 1e-3
_TINY = 1e-12
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """Insult lexicon and calibration curve. The defaults use the seed insults and rate one targeted insult as toxic.

    `insults` maps words and stems (ending in '*') to their strength. `curve` holds the logistic
    intercept and the coefficients for the log of the summed clause scores and the log of the token count.
    """

    insults: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_INSULTS, 1.0)
    )
    curve: tuple[float, float, float] = (-4.0, 4.5, 0.0)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, seed: int = 0
) -> ToxicityModel:
    """Train a model on at most `max_examples` rows of `labels` (`doc_id`, `label`: 1 for toxic).

    Returns the untrained model if there are no labels.
    """
    examples = checkpoint(sample_labelled_docs(docs, labels, max_examples, seed))
    insults = _fit_strengths(
        _select_candidates(examples), examples.drop("text").toArrow()
    )
    calibration_df = _with_clause_scores(
        examples.select("label", "text"), insults
    ).select("label", *_calibration_features())
    targets, *features = (
        column.to_numpy() for column in calibration_df.toArrow().columns
    )
    return ToxicityModel(
        insults, _fit_calibration_curve(np.column_stack(features), targets)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return each document's `score` (0 to 1), number of `matched_clauses`, and tokenized `worst_clause`.

    A text without a matched clause, such as an empty one, has a low score and a null `worst_clause`.
    Ties for the worst clause go to the first. See `hostsieve.llm` for how other edge cases are handled.
    """
    scored = _with_clause_scores(
        deduplicate_by_id(docs).select(F.col("doc_id").cast("long"), "text"),
        model.insults,
    )
    logit = sum(
        feature * coefficient
        for feature, coefficient in zip(_calibration_features(), model.curve)
    )
    return scored.select(
        "doc_id",
        (1 / (1 + F.exp(-logit))).alias("score"),
        "matched_clauses",
        "worst_clause",
    )


class _TokenCache(dict):
    """Cache of (symbol, strength) per token. Insults and violent terms are also tracked in `hostile`."""

    def __init__(self, insults: Mapping[str, float]):
        self.insults, self.hostile = insults, set()
        self.openings = {entry[: _STEM_LENGTHS[0]] for entry in insults}

    def __missing__(self, token: str) -> tuple[int, float]:
        tag = WORD_TO_SYMBOL.get(token, WORD), 1.0
        if token[: _STEM_LENGTHS[0]] in self.openings and token not in WORD_TO_SYMBOL:
            strength = sum(self.insults.get(entry, 0.0) for entry in _entries([token]))
            tag = (SLUR, strength) if strength else tag
        if tag[0] in (SLUR, VIOLENCE):
            self.hostile.add(token)
        self[token] = tag
        return tag


def _normalize_text(text: str) -> str:
    return text.lower().replace("’", "'")


def _tokenize(text: str) -> list[str]:
    return _TOKEN_PATTERN.findall(_normalize_text(text))


def _normalize_separators(normalized_text: str) -> bytes:
    """Replace word separators not covered by `_ASCII_SIGN` with spaces and encode the text as UTF-8."""
    text = (
        normalized_text
        if normalized_text.isascii()
        else _OTHER_SIGN.sub(" ", normalized_text)
    )
    if "'" in text:
        text = _SECOND_APOSTROPHE.sub(r"\1 ", _LOOSE_APOSTROPHE.sub(" ", text))
    return text.encode()


def _count_tokens(normalized_text: str) -> int:
    """Count the tokens `_tokenize` would return using only a mask: "it's me, ann" becomes ' wwww ww  www'."""
    mask = b" " + _normalize_separators(normalized_text).translate(
        _MASK_TRANSLATION_TABLE
    )
    return mask.count(b" w") + sum(
        normalized_text.count(char) for char in _PUNCTUATION if char in normalized_text
    )


def _entries(words: list[str]) -> list[str]:
    """Return the lexicon entries that can match `words`: the words themselves and their stems."""
    return words + [
        word[:length] + "*"
        for length in _STEM_LENGTHS
        for word in words
        if len(word) > length
    ]


def _with_stems(words: pa.Table) -> pa.Table:
    """Append a row for each stem of the word in `entry`. This is the Arrow equivalent of `_entries`."""
    tables = [words]
    for length in _STEM_LENGTHS:
        words = words.filter(pc.greater(pc.utf8_length(words["entry"]), length))
        stems = pc.utf8_replace_slice(words["entry"], length, sys.maxsize, "*")
        tables.append(
            words.set_column(words.column_names.index("entry"), "entry", stems)
        )
    return pa.concat_tables(tables)


def _count_entries(
    examples: pa.RecordBatch, vocabulary: pa.Array | None = None
) -> pa.Table:
    """Return `doc_id`, `label`, `entry` and capped `count` per example and entry, limited to `vocabulary` if given."""
    texts = [
        _normalize_separators(_normalize_text(text)).translate(_WORD_TRANSLATION_TABLE)
        for text in examples["text"].to_pylist()
    ]
    words, bounds = split_words(pa.array(texts, pa.string()))
    parent_rows = pa.table(
        examples.select(["doc_id", "label"]).take(
            np.repeat(np.arange(len(texts)), np.diff(bounds))
        )
    )
    is_grammar_word = pc.is_in(words, pa.array(list(WORD_TO_SYMBOL)))
    entries = _with_stems(
        parent_rows.append_column("entry", words).filter(pc.invert(is_grammar_word))
    )
    if vocabulary is not None:
        entries = entries.filter(pc.is_in(entries["entry"], vocabulary))
    counts = entries.group_by(entries.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return counts.set_column(
        3, "count", pc.min_element_wise(counts["count_all"], _MAX_COUNT_PER_EXAMPLE)
    )


def _build_attack_pattern(insults: Mapping[str, float]) -> str | None:
    """Build a regex that matches every insult and violent term in normalized text, with few false positives."""
    entries = [word for word, symbol in WORD_TO_SYMBOL.items() if symbol == VIOLENCE]
    entries = sorted(
        [*entries, *(entry for entry, strength in insults.items() if strength)]
    )
    if len(entries) > _MAX_SEARCH_TERMS:
        return None
    words = "|".join(re.escape(entry) for entry in entries if not entry.endswith("*"))
    stems = "".join(
        "|" + re.escape(entry[:-1]) for entry in entries if entry.endswith("*")
    )
    return rf"(?:^|\W)(?:(?:{words})(?:\W|$){stems})"


def _find_matching_clauses(
    pattern: str, normalized_texts: list[str]
) -> list[list[str]]:
    """Return the clauses that match `pattern` for each text."""
    texts = pa.array(normalized_texts, pa.string())
    clauses_by_text = [[] for _ in normalized_texts]
    matched_indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    clause_lists = pc.split_pattern_regex(
        texts.take(matched_indices), f"[{_CLAUSE_DELIMITERS}]"
    )
    text_indices = matched_indices.take(clause_lists.value_parent_indices())
    clauses = clause_lists.flatten()
    is_match = pc.match_substring_regex(clauses, pattern)
    for text_index, clause in zip(
        text_indices.filter(is_match).to_pylist(), clauses.filter(is_match).to_pylist()
    ):
        clauses_by_text[text_index].append(clause)
    return clauses_by_text


def _extract_candidate_tokens(
    texts: list[str], pattern: str | None
) -> Iterator[tuple[list[str], int]]:
    """For each text, return the tokens of clauses matching `pattern` (all if None) and the total token count."""
    if pattern is None:
        return ((tokens, len(tokens)) for tokens in map(_tokenize, texts))
    normalized_texts = list(map(_normalize_text, texts))
    candidate_tokens = (
        _tokenize("\n".join(clauses))
        for clauses in _find_matching_clauses(pattern, normalized_texts)
    )
    return zip(candidate_tokens, map(_count_tokens, normalized_texts))


def _match_clauses(
    tokens: list[str], cache: _TokenCache, grammar: ArcTable
) -> Iterator[tuple[float, list[str]]]:
    tags = list(map(cache.__getitem__, tokens))
    if cache.hostile.isdisjoint(tokens):
        return
    start = 0
    for end in [
        *(index for index, (symbol, _) in enumerate(tags) if symbol == CLAUSE_END),
        len(tags),
    ]:
        if not cache.hostile.isdisjoint(tokens[start:end]) and (
            score := score_clause(grammar, tags[start:end])
        ):
            yield score, tokens[start:end]
        start = end + 1


def _with_clause_scores(texts: DataFrame, insults: Mapping[str, float]) -> DataFrame:
    """Replace `text` in a (key, text) DataFrame with its token count and clause match results."""
    (key, key_type), grammar, pattern = (
        texts.dtypes[0],
        build_abuse_grammar(),
        _build_attack_pattern(insults),
    )

    def score_batch(batch: pa.RecordBatch) -> list[tuple]:
        cache, rows = _TokenCache(insults), []
        for key_value, (tokens, count) in zip(
            batch[key].to_pylist(),
            _extract_candidate_tokens(batch["text"].to_pylist(), pattern),
        ):
            clauses = list(_match_clauses(tokens, cache, grammar))
            worst_clause = (
                " ".join(max(clauses, key=lambda clause: clause[0])[1])
                if clauses
                else None
            )
            rows.append(
                (
                    key_value,
                    count,
                    sum(score for score, _ in clauses),
                    len(clauses),
                    worst_clause,
                )
            )
        return rows

    score_schema = (
        "tokens long, evidence double, matched_clauses long, worst_clause string"
    )
    return map_texts(texts, score_batch, f"{key} {key_type}, {score_schema}")


def _calibration_features() -> list[Column]:
    return [F.lit(1.0), F.log1p("evidence"), F.log1p("tokens")]


def _select_candidates(examples: DataFrame) -> pa.Table:
    """Return `_count_entries` rows for the seed insults and the entries associated with toxic examples."""

    def count_by_label(batch: pa.RecordBatch) -> dict:
        sums = (
            _count_entries(batch)
            .group_by(["entry", "label"], use_threads=False)
            .aggregate([("count", "sum")])
        )
        return _table_to_arrays(sums)

    counts = map_texts(
        examples, count_by_label, "entry string, label int, count_sum long"
    ).groupBy("entry")
    counts = counts.agg(
        F.expr("sum(label * count_sum) AS toxic"), F.expr("sum(count_sum) AS total")
    )
    threshold = F.greatest(
        F.lit(_LEAST_TOXIC_COUNT), F.col("total") * _LEAST_TOXIC_SHARE
    )
    candidates = (
        counts.filter(F.col("toxic") >= threshold)
        .select("entry")
        .toArrow()["entry"]
        .to_pylist()
    )
    broadcast_vocabulary = examples.sparkSession.sparkContext.broadcast(
        pa.array([*candidates, *SEED_INSULTS])
    )

    def count_candidates(batch: pa.RecordBatch) -> dict:
        return _table_to_arrays(_count_entries(batch, broadcast_vocabulary.value))

    return map_texts(
        examples, count_candidates, "doc_id long, label int, entry string, count long"
    ).toArrow()


def _table_to_arrays(table: pa.Table) -> dict[str, pa.Array]:
    return {name: table[name].combine_chunks() for name in table.column_names}


def _fit_strengths(occurrences: pa.Table, labels: pa.Table) -> dict[str, float]:
    """Regress `labels` on entry counts and return the strengths of all seeds and of nonzero candidates."""
    labels = labels.sort_by("doc_id")
    occurrences = occurrences.sort_by([("entry", "ascending"), ("doc_id", "ascending")])
    entries = occurrences["entry"].combine_chunks().dictionary_encode()
    terms = entries.dictionary.to_pylist()
    insults = dict.fromkeys(SEED_INSULTS, 1.0)
    if not terms:
        return insults
    example_idx = np.searchsorted(
        labels["doc_id"].to_numpy(), occurrences["doc_id"].to_numpy()
    )
    coo_counts = (
        example_idx,
        entries.indices.to_numpy(),
        occurrences["count"].to_numpy(),
    )
    prior = np.array([insults.get(term, 0.0) for term in terms]) * _LOG_ODDS_PER_INSULT
    strengths = (
        _fit_sparse_regression(*coo_counts, labels["label"].to_numpy(), prior)
        / _LOG_ODDS_PER_INSULT
    ).round(6)
    return insults | {
        term: strength
        for term, strength in zip(terms, strengths.tolist())
        if strength or term in insults
    }


def _fit_sparse_regression(
    example_idx: np.ndarray,
    entry_idx: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    prior: np.ndarray,
) -> np.ndarray:
    """Fit non-negative logistic weights with an L2 penalty towards `prior` and an L1 penalty where it is 0.

    Uses greedy coordinate descent: each iteration updates the bias and the weight that reduces the loss
    most. No update changes a logit by more than 1, which ensures that the Newton steps reduce the loss.
    """
    weights = prior.copy()
    logits = np.bincount(example_idx, prior[entry_idx] * counts, len(labels))
    # Laplace smoothing (one pseudo-example per class) keeps the bias finite.
    toxic_share = (labels.sum() + 1) / (len(labels) + 2)
    max_step = 1 / counts.max()
    while True:
        probs = sigmoid(logits)
        bias_step = np.clip(
            (toxic_share - probs.mean()) / ((probs - probs**2).mean() + _TINY), -1, 1
        )
        logits += bias_step

        probs = sigmoid(logits)[example_idx]
        penalty_gradient = _LASSO * (prior == 0) + _RIDGE * (weights - prior)
        gradient = (
            np.bincount(entry_idx, counts * (probs - labels[example_idx]))
            + penalty_gradient
        )
        hessian_diag = np.bincount(entry_idx, counts**2 * (probs - probs**2)) + _RIDGE
        steps = np.clip(
            -gradient / hessian_diag, -np.minimum(weights, max_step), max_step
        )
        best = (gradient * steps).argmin()
        if max(-gradient[best] * steps[best], abs(bias_step)) < _LEAST_GAIN:
            return weights
        weights[best] += steps[best]
        logits[example_idx[entry_idx == best]] += (
            steps[best] * counts[entry_idx == best]
        )


def _fit_calibration_curve(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression with damped Newton steps, regularized towards the default curve."""
    prior = np.array(ToxicityModel.curve)
    coefficients = prior.copy()
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (probs - labels) + _RIDGE * (coefficients - prior)
        hessian = (features.T * (probs * (1 - probs))) @ features + _RIDGE * np.eye(
            len(coefficients)
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(
            1.0, np.abs(features @ step).mean() if len(labels) else 0.0
        )
    return tuple(coefficients.round(9).tolist())
