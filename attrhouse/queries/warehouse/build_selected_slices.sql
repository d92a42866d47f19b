WITH chosen (load_id, source_id, slice_value) AS (
    VALUES (1, 1, '2023-04-03'), (2, 1, '9999-12-31'), (3, 2, '2023-02-28'),
           (4, 2, '2023-03-31'), (5, 3, '2023-02-28'), (6, 3, '2023-03-31')
),
keyed AS (
    SELECT *, dense_rank() OVER (ORDER BY id) AS client_id
    FROM feed_rows JOIN chosen USING (source_id, slice_value) WHERE id IS NOT NULL
),
facts AS (
    SELECT load_id, sum(len(names)) AS fact_rows, max(client_id) AS max_client_id
    FROM (
        FROM keyed WHERE period IN (FROM real_dates)
        QUALIFY row_number() OVER (
            PARTITION BY source_id, id, period ORDER BY load_id DESC, arrival_seq DESC) = 1
    )
    GROUP BY ALL
)
SELECT load_id::BIGINT AS load_id, source_id::BIGINT AS source_id, slice_value AS source_report_dt,
    coalesce(row_count, 0) AS rows_loaded, coalesce(fact_rows, 0)::BIGINT AS fact_rows,
        max_client_id
FROM chosen LEFT JOIN slices USING (source_id, slice_value) LEFT JOIN facts USING (load_id)
