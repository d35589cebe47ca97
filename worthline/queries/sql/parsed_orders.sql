-- Raw order records beside the value of each field, null where it cannot be read.
SELECT *,
    CASE WHEN regexp_full_match(uid, ' *[0-9]+ *')
         THEN TRY_CAST(trim(uid) AS UBIGINT)::DECIMAL(20, 0) END AS uid_value,
    CASE WHEN regexp_full_match(
             buy_ts, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)? *')
          AND trim(buy_ts) NOT LIKE '0000%'
         THEN TRY_CAST(trim(buy_ts) AS TIMESTAMP) END AS buy_value,
    CASE WHEN regexp_full_match(revenue, ' *[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)? *')
          AND isfinite(TRY_CAST(trim(revenue) AS DOUBLE))
         THEN TRY_CAST(trim(revenue) AS DOUBLE) END AS revenue_value
FROM order_export
