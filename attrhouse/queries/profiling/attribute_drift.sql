WITH counts AS (
    SELECT attribute_name, report_dt, count(*) AS size,
        CASE WHEN amount IS NULL THEN -2 WHEN amount <= 0 THEN sign(amount)
             ELSE strpos(amount::TEXT, '.') - 1 END AS bin
    FROM monthly_amounts GROUP BY ALL
),
grid AS (
    SELECT *, unnest(range(-2, 17)) AS bin
    FROM (SELECT attribute_name, report_dt, sum(size) AS total FROM counts GROUP BY ALL)
),
shares AS (
    SELECT attribute_name, report_dt, bin, greatest(coalesce(size, 0) / total, 0.0001) AS p
    FROM grid LEFT JOIN counts USING (attribute_name, report_dt, bin)
)
SELECT attribute_name, report_dt, previous_dt, sum((p - q) * ln(p / q)) AS stability_index
FROM (
    SELECT *, lag(p) OVER series AS q, lag(report_dt) OVER series AS previous_dt FROM shares
    WINDOW series AS (PARTITION BY attribute_name, bin ORDER BY report_dt)
)
WHERE previous_dt IS NOT NULL GROUP BY ALL
