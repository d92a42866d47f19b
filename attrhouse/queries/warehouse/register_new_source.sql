WITH keyed AS (
    SELECT *, dense_rank() OVER (ORDER BY o_custkey::TEXT) AS client_id,
        last_day(o_orderdate)::TEXT AS report_dt
    FROM orders WHERE o_custkey IS NOT NULL
),
latest AS (
    FROM keyed WHERE report_dt IS NOT NULL
    QUALIFY o_orderkey = max(o_orderkey) OVER (PARTITION BY client_id, report_dt)
)
SELECT client_id, unnest([25, 26, 27]) AS attribute_id, report_dt,
    unnest([o_orderstatus, try_cast(o_totalprice::TEXT AS DECIMAL(18, 2))::TEXT, o_orderpriority])
        AS attribute_value,
    4::BIGINT AS source_id
FROM latest
