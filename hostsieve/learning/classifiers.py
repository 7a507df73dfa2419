"""Spark ML logistic regression classifiers over token counts.

Feature extraction is the same at every data size. Tokens are looked up in the training vocabulary table,
out-of-vocabulary tokens map to a single unknown token, and the ids are hashed into term-frequency vectors.
"""

import json
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsieve.functions.logits import probability
from hostsieve.functions.text import append_bigram_hashes
from hostsieve.learning.datasets import DatasetSize
from hostsieve.learning.models import get_output_root
from hostsieve.learning.sliced_regression import fit_in_slices
from hostsieve.learning.tokenizers import Tokenizer
from hostsieve.learning.trainer import shard_count
from hostsieve.operators.joins import lookup_join
from hostsieve.sources import files
from hostsieve.sources.run_logs import new_run_id

# Convergence tolerance on the relative change in the objective; there is no iteration limit.
TOLERANCE = 1e-3
# Variance of the Gaussian prior on each weight; the regularization weakens as the training set grows.
PRIOR_VARIANCE = 0.3
# Spark ML collects the full gradient on every iteration. Above this many weights, the same optimizer runs in slices.
COLLECTED_WEIGHTS = 2**18

# Allocate several weights per vocabulary token to limit hash collisions.
_WEIGHTS_PER_TOKEN = 8
_FEWEST_WEIGHTS = 2**14
_MOST_WEIGHTS = 2**22


@dataclass(frozen=True)
class Classifier:
    """A logistic regression for one `dataset`. `root` is the output directory holding its vocabulary and `split`."""

    dataset: str
    tokenizer: Tokenizer
    regression: LogisticRegressionModel
    root: str
    split: str | None

    def score(self, texts: DataFrame) -> DataFrame:
        """Replace `input_text` with `margin` and `score`, the log-odds and the probability of label 1."""
        encoded = self.tokenizer.with_ids(
            texts.withColumn("dataset", F.lit(self.dataset)), self.root
        )
        return self.score_ids(encoded).drop("dataset")

    def score_ids(self, encoded: DataFrame) -> DataFrame:
        """Like `score`, for rows that already have `input_ids`."""
        logits = self.regression.transform(
            _with_features(encoded, self.tokenizer, self.regression.numFeatures)
        )
        margins = logits.withColumn("margin", vector_to_array(F.col("_logits"))[1])
        return margins.withColumn("score", probability(F.col("margin"))).drop(
            "_features", "_logits"
        )

    def save(self) -> str:
        """Save the classifier under `models` in its output directory and return its path."""
        path = f"{self.root}/models/{self.dataset}_{self.tokenizer.strategy}-logistic_{new_run_id()}"
        self.regression.save(f"{path}/regression")
        metadata = {
            "dataset": self.dataset,
            "tokenizer": asdict(self.tokenizer),
            "split": self.split,
        }
        files.write_bytes(f"{path}/classifier.json", json.dumps(metadata).encode())
        return path


def load_classifier(path: str) -> Classifier:
    path = files.qualify_path(SparkSession.active(), path)
    metadata = json.loads(files.read_bytes(f"{path}/classifier.json"))
    regression = LogisticRegressionModel.load(f"{path}/regression")
    return Classifier(
        metadata["dataset"],
        Tokenizer(**metadata["tokenizer"]),
        regression,
        get_output_root(path),
        metadata["split"],
    )


def fit_regression(
    train: DataFrame, tokenizer: Tokenizer, size: DatasetSize, tokens: int
) -> LogisticRegressionModel:
    """Fit a logistic regression on (label, input_ids) rows. `tokens` is the vocabulary size."""
    # One empty row per label keeps the fit finite when a label is missing or there are no tokens.
    dummy_rows = train.sparkSession.range(2, numPartitions=1).selectExpr(
        "id AS label", "array() AS input_ids"
    )
    num_features = min(max(_WEIGHTS_PER_TOKEN * tokens, _FEWEST_WEIGHTS), _MOST_WEIGHTS)
    featurized = _with_features(
        train.select("label", "input_ids").union(dummy_rows), tokenizer, num_features
    )
    estimator = LogisticRegression(
        featuresCol="_features",
        rawPredictionCol="_logits",
        probabilityCol="",
        predictionCol="",
        regParam=1 / (PRIOR_VARIANCE * (size.train_rows + 2)),
        standardization=False,
        tol=TOLERANCE,
        maxIter=2**31 - 1,
    )
    num_shards = shard_count(size.train_rows, size.text_bytes)
    if num_features <= COLLECTED_WEIGHTS:
        return estimator.fit(featurized.coalesce(num_shards))
    return fit_in_slices(
        estimator,
        featurized,
        num_features,
        min(num_shards, train.sparkSession.sparkContext.defaultParallelism),
    )


def attribute_ngrams(classifier: Classifier, texts: DataFrame) -> DataFrame:
    """Compute each distinct n-gram's exact contribution to its text's benign log-odds: weight times occurrences."""
    if classifier.tokenizer.strategy != "ngram":
        raise ValueError("only an n-gram classifier is a plain sum over its tokens")
    intercept = -classifier.regression.intercept
    tokenized = texts.select(
        "example_id", "input_text", classifier.tokenizer.units().alias("units")
    )
    # Recover each n-gram's weight by scoring it as a standalone text and subtracting the intercept.
    distinct_ngrams = (
        tokenized.select(F.explode("units").alias("unit"))
        .distinct()
        .withColumn("input_text", F.col("unit"))
    )
    weights = classifier.score(distinct_ngrams).select(
        "unit", (-F.col("margin") - intercept).alias("weight")
    )

    ngrams = classifier.score(tokenized).select(
        "example_id", "margin", F.explode("units").alias("unit")
    )
    ngram_counts = ngrams.groupBy("example_id", "margin", "unit").agg(
        F.count("*").cast("int").alias("occurrences")
    )
    return lookup_join(ngram_counts, weights, ["unit"]).select(
        "example_id",
        "unit",
        "occurrences",
        "weight",
        (F.col("weight") * F.col("occurrences")).alias("attribution"),
        F.lit(intercept).alias("intercept"),
        (-F.col("margin")).alias("benign_logit"),
    )


def _with_features(encoded: DataFrame, tokenizer: Tokenizer, weights: int) -> DataFrame:
    """Hash `input_ids` into term frequencies. Add bigrams except for n-grams, whose overlap already captures local order."""
    ids = F.col("input_ids").cast("array<bigint>")
    terms = encoded.withColumn(
        "input_ids", ids if tokenizer.strategy == "ngram" else append_bigram_hashes(ids)
    )
    hashing_tf = HashingTF(
        numFeatures=weights, inputCol="input_ids", outputCol="_features"
    )
    return hashing_tf.transform(terms).drop("input_ids")
