"""Hand-computed test cases for queries that are otherwise only checked against SQL."""

import math
from datetime import UTC, datetime, timedelta

import pytest

from hostsieve.plans import evaluation, runs
from tests.helpers import assert_same_rows, write_rows

START = datetime(2026, 1, 1, tzinfo=UTC)


def epoch(run_name, epoch_number, loss=0.5, f1=0.5, minute=0):
    return (
        f"logs/domain/{run_name}_1.csv",
        "1",
        epoch_number,
        1.0,
        loss,
        0.5,
        0.5,
        0.5,
        f1,
        START + timedelta(minutes=minute),
    )


@pytest.fixture
def stalling_run(tmp_path):
    """Loss improves in epochs 1, 2 and 7, and F1 in epochs 1, 5 and 8. Epoch 4 is missing and epoch 2 is duplicated."""
    metrics = [(7, 0.1, 0.6), (1, 0.9, 0.5), (2, 0.5, 0.5), (3, 0.5, None)]
    metrics += [(5, math.nan, 0.6), (6, 0.7, 0.2), (8, 0.3, 0.9)]
    write_rows(
        tmp_path, "run_logs", [epoch("dga_m", *row) for row in [*metrics, metrics[2]]]
    )
    return str(tmp_path)


def test_run_stops_after_three_epochs_without_improvement(spark, stalling_run):
    expected = [(1, True, 0.9, 0, False), (2, True, 0.5, 0, False)]
    expected += [
        (3, False, 0.5, 1, False),
        (5, False, 0.5, 2, False),
        (6, False, 0.5, 3, True),
    ]
    assert_same_rows(
        runs.early_stop_trace(spark, stalling_run).drop("log_path"), expected
    )


def test_higher_patience_selects_later_best_checkpoint(spark, stalling_run):
    expected = [("loss", 3, 2, 0.5, 6, True), ("loss", 5, 7, 0.1, 8, False)]
    expected += [("f1", 3, 8, 0.9, 8, False), ("f1", 5, 8, 0.9, 8, False)]
    assert_same_rows(
        runs.best_checkpoints(spark, stalling_run).drop("log_path"), expected
    )


def test_pareto_front_excludes_dominated_and_tied_runs(spark, tmp_path):
    # Each run's F1, duration in minutes, F1 rank and whether it is on the Pareto front.
    leaderboard = {
        "dga_quick": (0.7, 1, 5, True),
        "dga_twin": (0.8, 5, 3, False),
        "dga_other-twin": (0.8, 5, 3, False),
        "dga_best": (0.9, 9, 1, True),
        "dga_slower": (0.9, 10, 1, False),
        "dga_worse": (0.6, 1, 6, False),
        "malware_alone": (0.1, 99, 1, True),
    }
    final_epochs = [
        epoch(name, 2, f1=f1, minute=minutes)
        for name, (f1, minutes, *_) in leaderboard.items()
    ]
    write_rows(
        tmp_path,
        "run_logs",
        [*(epoch(name, 1, f1=0.0) for name in leaderboard), *final_epochs],
    )
    actual_df = runs.compare_architectures(spark, str(tmp_path)).select(
        "model", "val_f1", "minutes", "f1_rank", "pareto"
    )
    assert_same_rows(
        actual_df,
        [(name.split("_")[1], *values) for name, values in leaderboard.items()],
    )


def test_roc_curve_drops_points_only_between_equal_steps(spark, tmp_path):
    margins_by_label = {1: [6, 5, 4, 3], 0: [3, 2, 1, 1]}
    rows = [
        ("m", 1, 1, label, 0.0, margin)
        for label, margins in margins_by_label.items()
        for margin in margins
    ]
    write_rows(tmp_path, "model_outputs", rows)
    points = [
        (0, 0, None),
        (0, 1, 6.0),
        (0, 3, 4.0),
        (1, 4, 3.0),
        (2, 4, 2.0),
        (4, 4, 1.0),
    ]
    expected = [
        ("m", fp, tp, threshold, fp / 4, tp / 4) for fp, tp, threshold in points
    ]
    assert_same_rows(evaluation.roc_curves(spark, str(tmp_path)), expected)


@pytest.fixture
def explained(tmp_path):
    token_scores = {
        "[CLS]": 9.0,
        "##pay": 1.0,
        ".": 9.0,
        "##pal": 0.5,
        "x": -4.0,
        "login": -2.0,
        "paypal": 0.5,
        "[SEP]": 9.0,
    }
    rows = [(1, "m", 0.0, 1.0, [*token_scores], [*token_scores.values()])] * 2 + [
        (2, "m", 0.0, 0.0, ["x", "y", "z"], [0.25, None])
    ]
    write_rows(tmp_path, "token_attributions", rows)
    return str(tmp_path)


def test_subwords_merge_into_words_across_dropped_tokens(spark, explained):
    expected = [
        (1, 1, "paypal", 2, 1.5),
        (1, 2, "x", 1, -4.0),
        (1, 3, "login", 1, -2.0),
        (1, 4, "paypal", 1, 0.5),
    ]
    expected += [(2, 1, "x", 1, 0.25), (2, 2, "y", 1, 0.0)]
    assert_same_rows(evaluation.word_attributions(spark, explained), expected)


def test_explanations_sum_repeated_words_and_use_single_characters_only_as_fallback(
    spark, explained
):
    first_prediction = ("malicious", math.e / (1 + math.e))
    second_prediction = ("benign", 0.5)
    expected = [
        (1, 1, "paypal", 2.0, "benign", *first_prediction),
        (1, 2, "login", -2.0, "malicious", *first_prediction),
    ]
    expected += [
        (2, 1, "x", 0.25, "benign", *second_prediction),
        (2, 2, "y", 0.0, "malicious", *second_prediction),
    ]
    assert_same_rows(evaluation.explain_predictions(spark, explained), expected)


def test_model_word_totals_break_ties_in_code_point_order(spark, explained):
    expected = [
        ("m", 1, "login", 1, -2.0, "malicious"),
        ("m", 2, "paypal", 1, 2.0, "benign"),
    ]
    expected += [("m", 3, "x", 1, 0.25, "benign"), ("m", 4, "y", 1, 0.0, "malicious")]
    assert_same_rows(evaluation.model_word_totals(spark, explained), expected)
