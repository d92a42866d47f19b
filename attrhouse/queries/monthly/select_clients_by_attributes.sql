WITH incomes AS (
    SELECT client_id, report_dt, max(try_cast(attribute_value AS DECIMAL(18, 2))) AS income_amt
    FROM stored_monthly_attrs
    WHERE attribute_id = 5 AND regexp_full_match(attribute_value, '[0-9]{1,16}(\.[0-9]{1,2})?')
    GROUP BY ALL
),
flags AS (FROM stored_monthly_attrs WHERE attribute_value = '1')
SELECT client_id, report_dt, raw_client_id, income_amt
FROM incomes
SEMI JOIN (FROM flags WHERE attribute_id IN (8, 24)) USING (client_id, report_dt)
ANTI JOIN (FROM flags WHERE attribute_id = 15) USING (client_id, report_dt)
LEFT JOIN stored_client_keys USING (client_id)
WHERE income_amt >= 50000
