-- uses: modelling_splits, numeric_input_stats
WITH train AS (
    SELECT * FROM modelling_splits WHERE split = 'train'
), cells (target, place, input_name, cell) AS (
    SELECT target, 0, 'is_churned', if(is_churned, 'True', 'False') FROM train
    UNION ALL
    SELECT target, 1, 'is_weekend_session', if(is_weekend_session, 'True', 'False') FROM train
    UNION ALL
    SELECT target, 2, 'device', device FROM train
), fills AS (
    SELECT target, input_name, cell AS commonest
    FROM cells
    WHERE cell IS NOT NULL
    GROUP BY target, input_name, cell
    QUALIFY row_number() OVER (PARTITION BY target, input_name ORDER BY count(*) DESC, cell) = 1
), categories AS (
    SELECT target, place, input_name, coalesce(cell, commonest) AS category, commonest,
        count(*) AS n_rows
    FROM cells JOIN fills USING (target, input_name)
    GROUP BY ALL
), numeric_slots AS (
    SELECT target, count(scale) AS n_numeric FROM numeric_input_stats GROUP BY target
)
SELECT target, input_name, category, 'cat__' || input_name || '_' || category AS slot,
    (n_numeric + row_number() OVER (PARTITION BY target ORDER BY place, category) - 1)::INT
        AS slot_index,
    n_rows, category = commonest AS is_fill
FROM categories JOIN numeric_slots USING (target)
