"""DuckDB reference SQL for the training run queries."""

_EPOCHS = "(SELECT DISTINCT * FROM run_logs)"

RUN_EXTENTS = """
SELECT log_path, max(epoch) AS last_epoch, (epoch_us(max(logged_at)) - epoch_us(min(logged_at))) / 6e7 AS minutes
FROM run_logs GROUP BY log_path
"""

BEST_F1_EPOCHS = f"""
SELECT * FROM {_EPOCHS} WHERE isfinite(val_f1)
QUALIFY row_number() OVER (PARTITION BY log_path ORDER BY val_f1 DESC, epoch) = 1
"""

LOG_CELLS = f"""
SELECT log_path, epoch, run_id,
    replace(printf('%.6f', COLUMNS('_loss$')), '-nan', 'nan'),
    replace(printf('%.4f', COLUMNS('val_(acc|precision|recall|f1)')), '-nan', 'nan'),
    strftime(make_timestamp(epoch_us(logged_at)), '%Y-%m-%d %H:%M:%S') AS logged_at
FROM {_EPOCHS}
"""

SELECTED_LOGS = r"""
SELECT log_path, row_number() OVER (ORDER BY log_path) AS file_no,
    string_split(string_split(log_path, '/')[-1], '_')[2] AS model,
    count(DISTINCT epoch) AS epochs, min(logged_at) AS first_logged, max(logged_at) AS last_logged
FROM run_logs
WHERE regexp_full_match(log_path, 'logs/domain/dga_([^/]*_training_logs|own-char)_[^/]*\.csv')
GROUP BY log_path
"""

LEADERBOARD = f"""
WITH named AS (
    SELECT *, string_split(log_path, '/') AS folders, string_split(folders[-1], '_') AS pieces
    FROM ({BEST_F1_EPOCHS}) JOIN ({RUN_EXTENTS}) USING (log_path)
), runs AS (
    SELECT log_path, folders[-2] AS kind, if(pieces[1] = 'phish', 'phishing', pieces[1]) AS task, pieces[2] AS model,
        epoch AS best_epoch, val_f1, val_acc, val_precision, val_recall, minutes
    FROM named
)
SELECT *, rank() OVER (PARTITION BY kind, task ORDER BY val_f1 DESC) AS f1_rank,
    NOT EXISTS (
        SELECT 1 FROM runs other
        WHERE other.kind IS NOT DISTINCT FROM run.kind AND other.task = run.task AND other.log_path != run.log_path
            AND other.val_f1 >= run.val_f1 AND other.minutes <= run.minutes
    ) AS pareto
FROM runs run
"""

LEARNING_CURVES = f"""
SELECT log_path, epoch, train_loss, val_loss, val_acc, val_precision, val_recall, val_f1,
    (loss - min(loss) OVER run) / nullif(max(loss) OVER run - min(loss) OVER run, 0) AS scaled_loss
FROM (SELECT *, if(isfinite(train_loss), train_loss, NULL) AS loss FROM {_EPOCHS})
WINDOW run AS (PARTITION BY log_path)
"""

BEST_VALUES = """
SELECT log_path, metric, max(reading) FILTER (isfinite(reading)) AS best_value,
    first(epoch ORDER BY reading DESC, epoch) FILTER (isfinite(reading)) AS best_epoch
FROM run_logs UNPIVOT INCLUDE NULLS (reading FOR metric IN (val_acc, val_precision, val_recall, val_f1))
GROUP BY log_path, metric
"""

_REPLAYED_EPOCHS = f"""
WITH readings AS (
    SELECT log_path, epoch, monitor, patience, if(monitor = 'loss', val_loss, val_f1) AS reading,
        if(isfinite(reading), if(monitor = 'loss', reading, -reading), NULL) AS badness
    FROM {_EPOCHS}, (VALUES ('loss', 3), ('loss', 5), ('f1', 3), ('f1', 5)) settings(monitor, patience)
), compared AS (
    SELECT *, row_number() OVER run AS place,
        coalesce(badness < coalesce(min(badness) OVER (run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
            'inf'::DOUBLE), false) AS improved
    FROM readings WINDOW run AS (PARTITION BY log_path, monitor, patience ORDER BY epoch)
), counted AS (
    SELECT *, (place - max(if(improved, place, 0)) OVER run)::INT AS stale_epochs,
        max(epoch) FILTER (improved) OVER run AS best_epoch,
        arg_max(reading, epoch) FILTER (improved) OVER run AS best_value
    FROM compared WINDOW run AS (PARTITION BY log_path, monitor, patience ORDER BY epoch)
)
SELECT *, stale_epochs >= patience AS stops FROM counted
QUALIFY epoch <= coalesce(
    min(epoch) FILTER (stale_epochs >= patience) OVER (PARTITION BY log_path, monitor, patience), epoch)
"""

LAST_REPLAYED_EPOCHS = f"""
SELECT * FROM ({_REPLAYED_EPOCHS}) QUALIFY epoch = max(epoch) OVER (PARTITION BY log_path, monitor, patience)
"""

EARLY_STOP_TRACE = f"""
SELECT log_path, epoch, improved, best_value AS best_loss, stale_epochs, stops
FROM ({_REPLAYED_EPOCHS}) WHERE monitor = 'loss' AND patience = 3
"""

KEPT_CHECKPOINTS = f"""
SELECT log_path, monitor, patience, best_epoch, best_value, epoch AS final_epoch, stops AS stopped
FROM ({LAST_REPLAYED_EPOCHS})
"""

CHECKPOINT_SIZES = """
WITH expected AS (
    SELECT DISTINCT log_path, stage, 'models/' || log_path[6:-5] || '_' || stage || '.pt' AS ckpt_path
    FROM run_logs, (VALUES ('BEST'), ('FINAL')) stages(stage) WHERE log_path LIKE 'logs/%.csv'
)
SELECT log_path, stage, ckpt_path, size_bytes / 1048576 AS size_mib,
    coalesce(printf('%.2f', size_mib), 'N/A') AS size_text
FROM expected LEFT JOIN checkpoint_files USING (ckpt_path)
"""

LATENCIES = """
SELECT *, row_number() OVER (ORDER BY avg_latency_ms, ckpt_path) AS speed_rank
FROM (
    SELECT ckpt_path, count(*) AS passes, sum(timing.samples)::BIGINT AS samples,
        1000 * sum(timing.seconds) / sum(timing.samples) AS avg_latency_ms
    FROM (SELECT ckpt_path, unnest(timings) AS timing FROM checkpoint_files)
    WHERE NOT timing.warmup AND timing.samples > 0 AND isfinite(timing.seconds)
    GROUP BY ckpt_path
)
"""

SCORECARD = f"""
WITH best AS (
    SELECT *, if(log_path LIKE 'logs/%.csv', 'models/' || log_path[6:-5] || '_BEST.pt', NULL) AS ckpt_path
    FROM {_EPOCHS} WHERE isfinite(val_loss)
    QUALIFY row_number() OVER (PARTITION BY log_path ORDER BY val_loss, epoch) = 1
)
SELECT log_path, epoch AS best_epoch, val_loss, val_f1, minutes, size_bytes / 1048576 AS size_mib, avg_latency_ms
FROM best JOIN ({RUN_EXTENTS}) USING (log_path)
    LEFT JOIN checkpoint_files USING (ckpt_path) LEFT JOIN ({LATENCIES}) USING (ckpt_path)
"""
