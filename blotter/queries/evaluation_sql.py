"""DuckDB reference SQL for the exact results of the evaluation queries."""

_METRICS = "accuracy, macro_precision, macro_recall, macro_f1, macro_roc_auc, log_loss"

_SCORED_CTES = """
WITH cases AS (
    SELECT *, ['Other', 'Property', 'Vehicle', 'Violent'] AS classes,
        [p_other, p_property, p_vehicle, p_violent] AS scores,
        classes[list_position(scores, list_max(scores))] AS predicted
    FROM holdout_scores WHERE category IN ('Other', 'Property', 'Vehicle', 'Violent')),
per_class AS (SELECT *, unnest(classes) AS label, unnest(scores) AS score FROM cases),
ranked AS (
    SELECT *, label = category AS hit, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM per_class WINDOW rising AS (PARTITION BY model_key, run_kind, label ORDER BY score)),
figures AS (
    SELECT model_key, run_kind, label, count(*) FILTER (hit) AS support, count(*) - support AS negatives,
        count(*) FILTER (label = predicted) AS guessed, count(*) FILTER (hit AND label = predicted) AS correct,
        coalesce(correct / nullif(guessed, 0), 0) AS "precision",
        coalesce(correct / nullif(support, 0), 0) AS recall,
        coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
        (sum(mid_rank) FILTER (hit) - support * (support + 1) / 2) / nullif(support * negatives, 0) AS auc,
        sum(-ln(least(greatest(score, pow(2, -52)), 1 - pow(2, -52)))) FILTER (hit) AS loss
    FROM ranked GROUP BY model_key, run_kind, label),
occurring AS (FROM figures WHERE support + guessed > 0)"""

RUN_METRICS = f"""{_SCORED_CTES}
SELECT model_key, run_kind, sum(support)::BIGINT AS n_rows, sum(correct) / n_rows AS accuracy,
    avg("precision") AS macro_precision, avg(recall) AS macro_recall, avg(f1) AS macro_f1,
    CASE WHEN count(auc) = 4 THEN avg(auc) END AS macro_roc_auc, sum(loss) / n_rows AS log_loss
FROM occurring GROUP BY model_key, run_kind"""

CLASS_REPORT = f"""{_SCORED_CTES}
SELECT model_key, run_kind, label, "precision", recall, f1, support FROM occurring
UNION ALL
SELECT model_key, run_kind, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM occurring GROUP BY ALL
UNION ALL
SELECT model_key, run_kind, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
    weighted_avg(f1, support), sum(support)::BIGINT
FROM occurring GROUP BY ALL"""

CONFUSION_MATRIX = f"""{_SCORED_CTES}
SELECT model_key, run_kind, label AS true_class, predicted_class,
    count(*) FILTER (category = label AND predicted = predicted_class) AS n_rows,
    100 * n_rows / nullif(count(*) FILTER (category = label), 0) AS pct_of_true
FROM (SELECT *, unnest(classes) AS predicted_class FROM per_class)
GROUP BY model_key, run_kind, label, predicted_class"""

RUN_CONCLUSIONS = f"""{_SCORED_CTES}
SELECT model_key, run_kind, first(label ORDER BY support DESC, label) AS commonest_class,
    first(label ORDER BY round(f1, 12) DESC, label) AS strongest_class, max(f1) AS strongest_f1,
    first(label ORDER BY round(f1, 12), label) AS weakest_class, min(f1) AS weakest_f1
FROM occurring GROUP BY model_key, run_kind"""

AUC_BY_CLASS = f"""{_SCORED_CTES}
SELECT model_key, run_kind, label AS class_label, support AS positives, negatives, auc FROM figures"""

ROC_POINTS = f"""{_SCORED_CTES}
SELECT DISTINCT model_key, run_kind, label AS class_label, score AS threshold,
    count(*) FILTER (hit) OVER falling AS true_positives, count(*) FILTER (NOT hit) OVER falling AS false_positives,
    true_positives / nullif(support, 0) AS tpr, false_positives / nullif(negatives, 0) AS fpr
FROM ranked JOIN figures USING (model_key, run_kind, label)
WINDOW falling AS (PARTITION BY model_key, run_kind, label ORDER BY score DESC)"""

TUNING_EFFECT = f"""
WITH pairs AS (
    SELECT model_key, metric, max(x) FILTER (run_kind = 'baseline') AS baseline,
        max(x) FILTER (run_kind = 'tuned') AS tuned
    FROM ({RUN_METRICS}) UNPIVOT INCLUDE NULLS (x FOR metric IN ({_METRICS}))
    WHERE run_kind IN ('baseline', 'tuned') GROUP BY ALL)
SELECT *, CASE WHEN abs(tuned - baseline) < 1e-12 THEN 0 ELSE tuned - baseline END AS delta,
    CASE WHEN metric = 'log_loss' THEN delta < 0 ELSE delta > 0 END AS improved
FROM pairs"""

MERGED_COMPARISON = f"""
WITH fresh AS ({RUN_METRICS})
SELECT model_key || ' (' || run_kind || ')' AS model, {_METRICS}, 42 AS random_seed, model_key FROM fresh
UNION ALL
SELECT model, {_METRICS}, random_seed, model_key FROM model_comparison
WHERE model_key IS NULL OR model_key NOT IN (SELECT model_key FROM fresh)"""
