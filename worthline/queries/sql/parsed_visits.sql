-- Raw visit records beside the value of each field, null where it cannot be read.
SELECT *,
    CASE WHEN regexp_full_match(uid, ' *[0-9]+ *')
         THEN TRY_CAST(trim(uid) AS UBIGINT)::DECIMAL(20, 0) END AS uid_value,
    CASE WHEN regexp_full_match(
             start_ts, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)? *')
          AND trim(start_ts) NOT LIKE '0000%'
         THEN TRY_CAST(trim(start_ts) AS TIMESTAMP) END AS start_value,
    CASE WHEN regexp_full_match(
             end_ts, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)? *')
          AND trim(end_ts) NOT LIKE '0000%'
         THEN TRY_CAST(trim(end_ts) AS TIMESTAMP) END AS end_value,
    CASE WHEN regexp_full_match(source_id, ' *[+-]?[0-9]+ *')
         THEN TRY_CAST(trim(source_id) AS BIGINT) END AS source_value
FROM visit_export
