SELECT source_id, strftime(load_start_dtime, '%Y-%m') AS load_month,
    count(*) AS attempts, count(DISTINCT loading_id) AS loads,
    count(*) FILTER (load_status = 'success') AS successes,
    count(*) FILTER (load_status = 'failed') AS failures,
    coalesce(sum(rows_loaded) FILTER (load_status = 'success'), 0)::BIGINT AS rows_loaded,
    avg(seconds) FILTER (seconds >= 0) AS mean_seconds,
    max(seconds) FILTER (seconds >= 0) AS max_seconds
FROM (
    SELECT *, (epoch_us(load_end_dtime) - epoch_us(load_start_dtime)) / 1e6 AS seconds FROM attempts
)
GROUP BY ALL
