SELECT id, attribute_name, own.report_dt, count(span.amount) AS value_count,
    sum(span.amount)::DECIMAL(28, 2) AS sum_amt,
    min(span.amount) AS min_amt, max(span.amount) AS max_amt
FROM monthly_amounts AS own JOIN monthly_amounts AS span USING (id, attribute_name)
WHERE span.report_dt <= own.report_dt
  AND try_cast(span.report_dt AS DATE)
      >= date_trunc('month', try_cast(own.report_dt AS DATE)) - INTERVAL 2 MONTH
GROUP BY ALL
