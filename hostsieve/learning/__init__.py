"""Training, scoring and feature attribution for text classifiers.

`classifiers` fits logistic regression with Spark ML, or with `sliced_regression` and `lbfgs` for high-dimensional
models. The other modules implement epoch-based training with features that Spark ML lacks: mini-batches,
learning-rate schedules, checkpoints and early stopping.
"""
