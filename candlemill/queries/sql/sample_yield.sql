WITH counted AS (
    SELECT symbol, 'bar' AS step, date FROM price_bars
    UNION ALL SELECT symbol, 'feature', date FROM $feature_table
    UNION ALL SELECT symbol, 'kept', date FROM $scale_features
    UNION ALL SELECT symbol, split, label_date FROM $training_set
)
SELECT symbol,
    count(*) FILTER (step = 'bar') AS n_bars,
    count(*) FILTER (step = 'feature') AS n_feature_rows,
    count(*) FILTER (step = 'kept') AS n_kept_rows,
    count(*) FILTER (step IN ('train', 'test')) AS n_samples,
    count(*) FILTER (step = 'train') AS n_train,
    count(*) FILTER (step = 'test') AS n_test,
    max(date) FILTER (step = 'train') AS last_train_date,
    min(date) FILTER (step = 'test') AS first_test_date
FROM counted
GROUP BY ALL
