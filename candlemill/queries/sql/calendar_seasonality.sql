WITH bars AS $vendor_bars
SELECT symbol, unit, slot, count(*) AS n_bars, count(log_ret) AS n_returns,
    avg(log_ret) AS mean_return, stddev_samp(log_ret) AS std_return, avg(volume) AS mean_volume
FROM (
    SELECT *, unnest(['day_of_week', 'month']) AS unit,
        unnest([isodow(date) - 1, month(date)])::INT AS slot
    FROM $log_returns
)
GROUP BY ALL
