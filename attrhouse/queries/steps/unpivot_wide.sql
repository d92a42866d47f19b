-- The balance has its shortest digits, with an exponent below 0.001 and from ten million on.
WITH spelt AS (
    SELECT *, trim(regexp_replace(c_acctbal::TEXT, 'e.*|[-.]', '', 'g'), '0') AS digits,
        CASE
            WHEN isnan(c_acctbal) THEN 'NaN'
            WHEN isinf(c_acctbal) THEN if(c_acctbal < 0, '-Infinity', 'Infinity')
            WHEN c_acctbal = 0 OR abs(c_acctbal) >= 0.001 AND abs(c_acctbal) < 1e7 THEN c_acctbal::TEXT
            ELSE if(c_acctbal < 0, '-', '') || digits[1] || '.' || if(len(digits) > 1, digits[2:], '0')
                || 'E' || split_part(printf('%.17e', c_acctbal), 'e', 2)::INT
        END AS balance
    FROM customer
)
SELECT c_custkey, unnest(['c_name', 'c_nationkey', 'c_acctbal', 'c_mktsegment']) AS attribute_name,
    unnest([c_name, c_nationkey::TEXT, balance, c_mktsegment]) AS attribute_value
FROM spelt
