"""Compute probabilities, predicted classes and losses from binary classification logits."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hostsieve.functions.numbers import finite_or_null

MIN_SCORE = 1e-300


def has_valid_label() -> Column:
    return F.expr("label IS NOT NULL AND label IN (0, 1)")


def logit_margin() -> Column:
    """Return `logit_malicious` minus `logit_benign` in double precision; null unless both are finite."""
    return finite_or_null(
        F.col("logit_malicious").cast("double") - F.col("logit_benign").cast("double")
    )


def probability(margin: Column) -> Column:
    """Return a class's softmax probability given its logit margin over the other class."""
    score = 1 / (1 + F.exp(-margin))
    return F.when(score < MIN_SCORE, 0.0).otherwise(score)


def confidence(margin: Column) -> Column:
    """Return the probability of the predicted class."""
    return probability(F.abs(margin))


def predicted_label(score: Column) -> Column:
    """Return 1 if the positive-class probability exceeds 0.5, otherwise 0."""
    return (score > 0.5).cast("tinyint")


def class_name(is_malicious: Column) -> Column:
    """Map a boolean to 'malicious' or 'benign', preserving nulls."""
    return F.when(is_malicious, "malicious").when(~is_malicious, "benign")


def cross_entropy(margin: Column, label: Column) -> Column:
    """Return the negative log-likelihood of `label`, numerically stable for large margins."""
    wrong_class_margin = F.when(label == 1, -margin).otherwise(margin)
    return F.greatest(wrong_class_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))
