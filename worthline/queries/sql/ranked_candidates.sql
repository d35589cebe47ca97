SELECT learning_rate, max_depth, n_estimators,
    avg(fit_time) AS mean_fit_time, stddev_pop(fit_time) AS std_fit_time,
    avg(score_time) AS mean_score_time, stddev_pop(score_time) AS std_score_time,
    avg(score) AS mean_test_score, stddev_pop(score) AS std_test_score,
    CAST(rank() OVER (ORDER BY avg(score) DESC) AS INTEGER) AS rank_test_score,
    row_number() OVER (ORDER BY avg(score) DESC, learning_rate, max_depth, n_estimators) = 1 AS is_best
FROM trials
GROUP BY learning_rate, max_depth, n_estimators
