WITH judged AS (
    SELECT failure, (spp >= 3200)::BIGINT AS prediction
    FROM drilling_records
    WHERE spp IS NOT NULL AND failure IS NOT NULL
), counts AS (
    SELECT
        class::VARCHAR AS label,
        (SELECT count(*) FROM judged WHERE failure = class) AS support,
        (SELECT count(*) FROM judged WHERE prediction = class) AS predicted,
        (SELECT count(*) FROM judged WHERE failure = class AND prediction = class) AS correct
    FROM (SELECT failure AS class FROM judged UNION SELECT prediction FROM judged)
), classes AS (
    SELECT
        *,
        coalesce(correct / nullif(predicted, 0), 0) AS "precision",
        coalesce(correct / nullif(support, 0), 0) AS recall,
        coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
    FROM counts
), report AS (
    SELECT * FROM classes
    UNION ALL
    SELECT
        'macro avg', sum(support), sum(predicted), sum(correct),
        avg("precision"), avg(recall), avg(f1)
    FROM classes
    UNION ALL
    SELECT
        'weighted avg', sum(support), sum(predicted), sum(correct),
        sum("precision" * support) / sum(support),
        sum(recall * support) / sum(support),
        sum(f1 * support) / sum(support)
    FROM classes
)
SELECT
    label,
    coalesce(COLUMNS(['support', 'predicted', 'correct']), 0)::BIGINT,
    coalesce(COLUMNS(['precision', 'recall', 'f1']), 0),
    (SELECT coalesce(avg((failure = prediction)::INTEGER), 0) FROM judged) AS accuracy
FROM report
