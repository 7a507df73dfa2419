"""Aggregate token attribution scores into word-level explanations of a prediction.

Scores are contributions to the benign logit, so a positive one supports 'benign'.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostsieve.functions.logits import class_name, confidence, logit_margin
from hostsieve.functions.numbers import finite_or_null
from hostsieve.functions.subwords import CONTINUATION_PREFIX, MARKERS
from hostsieve.operators.ordering import top_per_group

TOP_WORDS = 20


def rebuild_words(attributions: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Merge subword tokens into one row per word: (record_id, word_no, word, pieces, score) and `passthrough_cols`.

    Special tokens and punctuation are dropped, and each continuation piece is appended to the preceding
    word. Merging happens within each row; the only shuffle is the deduplication on `record_id`.
    """

    def to_scored_token(token: Column, score: Column) -> Column:
        return F.struct(
            token.alias("token"),
            F.coalesce(finite_or_null(score.cast("double")), F.lit(0.0)).alias("score"),
        )

    def is_word_token(pair: Column) -> Column:
        return ~pair["token"].isin(*MARKERS) & pair["token"].rlike(r"[\p{L}\p{N}_]")

    def get_word_start(pair: Column, index: Column) -> Column:
        return F.when(
            (index == 0) | ~pair["token"].startswith(CONTINUATION_PREFIX), index
        )

    def slice_word(start: Column, word_index: Column) -> Column:
        end = F.coalesce(F.get("starts", word_index + 1), F.size("kept"))
        return F.slice("kept", start + 1, end - start)

    texts = attributions.filter("tokens IS NOT NULL AND scores IS NOT NULL")
    pairs = F.zip_with(
        F.slice("tokens", 1, F.size("scores")), "scores", to_scored_token
    )
    pieces = F.transform(
        "pairs.token",
        lambda token: F.regexp_replace(token, rf"\A{CONTINUATION_PREFIX}", ""),
    )
    return (
        texts.select("record_id", *passthrough_cols, "tokens", "scores")
        .dropDuplicates(["record_id"])
        .withColumn("kept", F.filter(pairs, is_word_token))
        .withColumn("starts", F.array_compact(F.transform("kept", get_word_start)))
        .select(
            "record_id",
            *passthrough_cols,
            F.posexplode(F.transform("starts", slice_word)).alias("position", "pairs"),
        )
        .select(
            "record_id",
            (F.col("position") + 1).alias("word_no"),
            F.array_join(pieces, "").alias("word"),
            F.size("pairs").alias("pieces"),
            F.aggregate(
                "pairs.score", F.lit(0.0), lambda acc, score: acc + score
            ).alias("score"),
            *passthrough_cols,
        )
    )


def top_words_by_text(attributions: DataFrame, top_n: int = TOP_WORDS) -> DataFrame:
    """Return each text's `top_n` words by absolute attribution score, along with its predicted class."""
    words = _aggregate_word_scores(
        attributions.withColumn("margin", logit_margin()), "margin"
    )
    ranked = top_per_group(
        words, ["record_id"], [F.abs("score").desc(), "word_no"], top_n, "word_rank"
    )
    return ranked.select(
        "record_id",
        "word_rank",
        "word",
        "score",
        class_name(F.col("score") <= 0).alias("supports"),
        class_name(F.col("margin") > 0).alias("predicted"),
        confidence(F.col("margin")).alias("confidence"),
    )


def top_words_by_model(attributions: DataFrame, top_n: int = TOP_WORDS) -> DataFrame:
    """Return each model's `top_n` words by absolute total attribution score across all its texts."""
    totals = (
        _aggregate_word_scores(attributions, "model_name")
        .groupBy("model_name", "word")
        .agg(F.count("*").alias("records"), F.sum("score").alias("total_score"))
    )
    ranked = top_per_group(
        totals,
        ["model_name"],
        [F.abs("total_score").desc(), "word"],
        top_n,
        "word_rank",
    )
    supported_class = class_name(F.col("total_score") <= 0).alias("supports")
    return ranked.select(
        "model_name", "word_rank", "word", "records", "total_score", supported_class
    )


def _aggregate_word_scores(attributions: DataFrame, passthrough_col: str) -> DataFrame:
    """Sum scores per text and word, dropping single-character words unless the text has no others."""
    word_scores = (
        rebuild_words(attributions, passthrough_col)
        .groupBy("record_id", passthrough_col, "word")
        .agg(F.sum("score").alias("score"), F.min("word_no").alias("word_no"))
    )
    max_word_length = F.max(F.length("word")).over(Window.partitionBy("record_id"))
    return word_scores.withColumn("longest", max_word_length).filter(
        "length(word) > 1 OR longest = 1"
    )
