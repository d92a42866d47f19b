SELECT date_trunc('hour', received_dtime) AS hour_start, source_id, count(*) AS observations,
    count(*) FILTER (id IS NULL OR attribute_name IS NULL OR observed_dt IS NULL) AS incomplete,
    count(*) FILTER (received_dtime::DATE - observed_dt > 2) AS late
FROM (SELECT DISTINCT * FROM attr_observations) GROUP BY ALL
