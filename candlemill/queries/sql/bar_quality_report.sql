WITH report AS (
    SELECT symbol, count(*) AS n_bars, min(date) AS first_date, max(date) AS last_date,
        count(*) FILTER (open + high + low + close IS NULL) AS n_missing_price,
        count(*) FILTER (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0) AS n_nonpositive_price,
        count(*) FILTER (
            open + high + low + close IS NOT NULL
            AND NOT (open BETWEEN low AND high AND close BETWEEN low AND high)
        ) AS n_inconsistent,
        count(*) FILTER (volume IS NULL) AS n_missing_volume,
        count(*) FILTER (volume = 0) AS n_zero_volume
    FROM $vendor_bars
    GROUP BY ALL
)
SELECT *,
    (SELECT count(DISTINCT date) FROM price_bars WHERE date BETWEEN first_date AND last_date)
        - n_bars AS n_absent_days
FROM report
