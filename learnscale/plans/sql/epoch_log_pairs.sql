-- Per-epoch (1-based) rows pairing loss and mean_absolute_error with their validation values.
WITH d AS (SELECT DISTINCT run_id, tr_size, epoch + 1 AS epoch, loss, val_loss, mean_absolute_error, val_mean_absolute_error
           FROM epoch_logs)
SELECT run_id, tr_size, epoch::INTEGER AS epoch, 'loss' AS metric, loss AS value, val_loss AS val_value FROM d
UNION ALL
SELECT run_id, tr_size, epoch::INTEGER, 'mean_absolute_error', mean_absolute_error, val_mean_absolute_error FROM d
