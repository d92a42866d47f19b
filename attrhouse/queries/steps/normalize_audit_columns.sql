SELECT 4::BIGINT AS source_id, o_orderkey AS arrival_seq, o_custkey::TEXT AS id,
    o_orderdate AS row_update_dtime, NULL::BIGINT AS loading_id, NULL::TEXT AS row_hash_val,
    last_day(o_orderdate)::TEXT AS report_dt
FROM orders
