"""DuckDB reference SQL for the evaluation queries."""

_MARGIN = "if(isfinite(logit_benign) AND isfinite(logit_malicious), logit_malicious::DOUBLE - logit_benign::DOUBLE, NULL)"

MARGINS = f"SELECT *, {_MARGIN} AS margin FROM model_outputs"
_VALID_OUTPUTS = (
    f"(SELECT * FROM ({MARGINS}) WHERE label IN (0, 1) AND margin IS NOT NULL)"
)
_OUTPUTS_WITH_DATASET = f"(SELECT scored.*, task, kind FROM {_VALID_OUTPUTS} scored JOIN training_texts USING (example_id))"

CONFUSION_COUNTS = """
    count(*) FILTER (label = 1 AND margin > 0) AS tp, count(*) FILTER (label = 0 AND margin > 0) AS fp,
    count(*) FILTER (label = 1 AND margin <= 0) AS fn, count(*) FILTER (label = 0 AND margin <= 0) AS tn
"""

# ROC AUC is computed from the rank sum of the positives (Mann-Whitney U), using mid-ranks for ties.
_METRICS_TEMPLATE = f"""
SELECT {{groups}}, count(*) AS n, {CONFUSION_COUNTS}, (tp + tn) / n AS val_acc,
    coalesce(tp / nullif(tp + fp, 0), 0) AS val_precision, coalesce(tp / nullif(tp + fn, 0), 0) AS val_recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS val_f1,
    (sum(mid_rank * label) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS roc_auc
FROM (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM {{outputs}} WINDOW rising AS (PARTITION BY {{groups}} ORDER BY margin)
) GROUP BY {{groups}}
"""

VALIDATION_METRICS = _METRICS_TEMPLATE.format(
    groups="model_name",
    outputs=f"{_VALID_OUTPUTS} WHERE example_id IN (SELECT example_id FROM stored_splits WHERE split_name = 'val')",
)
METRICS_BY_DATASET = _METRICS_TEMPLATE.format(
    groups="model_name, task, kind", outputs=_OUTPUTS_WITH_DATASET
)

_PREDICTION = """
    CASE WHEN margin > 0 THEN 'malicious' WHEN margin <= 0 THEN 'benign' END AS predicted,
    1 / (1 + exp(-abs(margin))) AS confidence
"""

PREDICTIONS = f"""
SELECT model_name, example_id, if(1 / (1 + exp(-margin)) < 1e-300, 0, 1 / (1 + exp(-margin))) AS score, {_PREDICTION}
FROM ({MARGINS})
"""

LOSSES = f"""
SELECT model_name, sum(size)::BIGINT AS n, count(*) AS batches,
    sum(size * loss) / sum(size) AS mean_loss, avg(loss) AS batch_mean_loss
FROM (
    SELECT model_name, count(*) AS size, avg(if(against > 40, against, ln(1 + exp(against)))) AS loss
    FROM (SELECT *, if(label = 1, -margin, margin) AS against FROM {_VALID_OUTPUTS})
    GROUP BY model_name, batch_id
) GROUP BY model_name
"""

CONFUSION_MATRICES = f"""
SELECT model_name, task, kind, actual::TINYINT AS actual, predicted::TINYINT AS predicted,
    count(*) FILTER (label = cells.actual AND (margin > 0)::INT = cells.predicted) AS outputs
FROM {_OUTPUTS_WITH_DATASET}, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(actual, predicted)
GROUP BY model_name, task, kind, cells.actual, cells.predicted
"""

ROC_POINTS = f"""
WITH points AS (
    SELECT DISTINCT model_name, margin AS threshold,
        sum(1 - label) OVER falling AS fp, sum(label) OVER falling AS tp
    FROM {_VALID_OUTPUTS} WINDOW falling AS (PARTITION BY model_name ORDER BY margin DESC)
), kept AS (
    SELECT * FROM points WINDOW falling AS (PARTITION BY model_name ORDER BY threshold DESC)
    QUALIFY (lag(fp) OVER falling + lead(fp) OVER falling = 2 * fp
        AND lag(tp) OVER falling + lead(tp) OVER falling = 2 * tp) IS NOT TRUE
    UNION ALL SELECT DISTINCT model_name, NULL, 0, 0 FROM points
)
SELECT model_name, fp::BIGINT AS fp, tp::BIGINT AS tp, threshold,
    fp / nullif(max(fp) OVER model, 0) AS fpr, tp / nullif(max(tp) OVER model, 0) AS tpr
FROM kept WINDOW model AS (PARTITION BY model_name)
"""

_WORDS = rf"""
WITH pairs AS (
    SELECT record_id, model_name, {_MARGIN} AS margin, place, tokens[place] AS token,
        if(isfinite(scores[place]), scores[place]::DOUBLE, 0) AS score
    FROM (SELECT DISTINCT * FROM token_attributions WHERE tokens IS NOT NULL AND scores IS NOT NULL),
        unnest(range(1, least(len(tokens), len(scores)) + 1)) places(place)
), kept AS (
    SELECT *, NOT starts_with(token, '##') OR place = min(place) OVER (PARTITION BY record_id) AS starts_word
    FROM pairs
    WHERE token NOT IN ('[CLS]', '[SEP]', '[PAD]', '[UNK]', '[MASK]') AND regexp_matches(token, '[\pL\pN_]')
)
SELECT record_id, model_name, margin, word_no, string_agg(regexp_replace(token, '^##', ''), '' ORDER BY place) AS word,
    count(*)::INT AS pieces, sum(score ORDER BY place) AS score
FROM (SELECT *, (count_if(starts_word) OVER (PARTITION BY record_id ORDER BY place))::INT AS word_no FROM kept)
GROUP BY record_id, model_name, margin, word_no
"""

_LONGER_WORDS = f"""
SELECT * FROM ({_WORDS}) QUALIFY length(word) > 1 OR max(length(word)) OVER (PARTITION BY record_id) = 1
"""

WORD_ATTRIBUTIONS = f"SELECT record_id, word_no, word, pieces, score FROM ({_WORDS})"

TOP_WORDS_BY_TEXT = f"""
SELECT record_id, (row_number() OVER (PARTITION BY record_id ORDER BY abs(score) DESC, word_no))::INT AS word_rank,
    word, score, if(score > 0, 'benign', 'malicious') AS supports, {_PREDICTION}
FROM (
    SELECT record_id, margin, word, min(word_no) AS word_no, sum(score ORDER BY word_no) AS score
    FROM ({_LONGER_WORDS}) GROUP BY record_id, margin, word
) QUALIFY word_rank <= 20
"""

TOP_WORDS_BY_MODEL = f"""
SELECT model_name, (row_number() OVER (PARTITION BY model_name ORDER BY abs(total_score) DESC, word))::INT AS word_rank,
    word, records, total_score, if(total_score > 0, 'benign', 'malicious') AS supports
FROM (
    SELECT model_name, word, count(DISTINCT record_id) AS records, sum(score) AS total_score
    FROM ({_LONGER_WORDS}) GROUP BY model_name, word
) QUALIFY word_rank <= 20
"""
