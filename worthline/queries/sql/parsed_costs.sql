-- Raw cost records beside the value of each field, null where it cannot be read.
SELECT *,
    CASE WHEN regexp_full_match(source_id, ' *[+-]?[0-9]+ *')
         THEN TRY_CAST(trim(source_id) AS BIGINT) END AS source_value,
    CASE WHEN regexp_full_match(
             dt, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)? *')
          AND trim(dt) NOT LIKE '0000%'
         THEN TRY_CAST(trim(dt) AS TIMESTAMP) END AS dt_value,
    CASE WHEN regexp_full_match(costs, ' *[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)? *')
          AND isfinite(TRY_CAST(trim(costs) AS DOUBLE))
         THEN TRY_CAST(trim(costs) AS DOUBLE) END AS costs_value
FROM cost_export
