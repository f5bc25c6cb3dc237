-- Every indicator on every row of `bars`, by `series` and `date`. Averages step row by row.
WITH RECURSIVE filled AS (
    SELECT *,
        row_number() OVER w AS i,
        close - lag(close) OVER w AS delta,
        last_value(close IGNORE NULLS) OVER w AS known_close,
        last_value(volume::DOUBLE IGNORE NULLS) OVER w AS known_volume
    FROM bars
    WINDOW w AS (PARTITION BY series ORDER BY date)
),
windowed AS MATERIALIZED (
    SELECT *,
        if(delta > 0, delta, 0) AS gain,
        if(delta < 0, -delta, 0) AS loss,
        if(count(close) OVER w5 = 5, avg(close) OVER w5, NULL) AS sma_5,
        if(count(close) OVER w15 = 15, avg(close) OVER w15, NULL) AS sma_15,
        if(count(close) OVER w30 = 30, avg(close) OVER w30, NULL) AS sma_30,
        nullif(known_close / lag(known_close + 0) OVER w - 1, 'NaN') AS variation_pct,
        nullif(known_volume / lag(known_volume) OVER w - 1, 'NaN') AS vol_variation_pct,
        nullif(known_volume / lag(known_volume, 10) OVER w - 1, 'NaN') AS vol_variation_pct_10,
        (isodow(date) - 1)::INT AS day_of_week_num,
        month(date)::INT AS month_num
    FROM filled
    WINDOW w AS (PARTITION BY series ORDER BY date),
        w5 AS (PARTITION BY series ORDER BY date ROWS 4 PRECEDING),
        w15 AS (PARTITION BY series ORDER BY date ROWS 14 PRECEDING),
        w30 AS (PARTITION BY series ORDER BY date ROWS 29 PRECEDING)
),
stepped AS (
    SELECT series, i, [close, close, close] AS emas, 1 AS age,
        0::DOUBLE AS avg_gain, 0::DOUBLE AS avg_loss
    FROM windowed
    WHERE i = 1
    UNION ALL
    SELECT bar.series, bar.i,
        list_transform([2 / 6, 2 / 16, 2 / 31], lambda a, k: coalesce(
            (pow(1 - a, age) * emas[k] + a * bar.close) / (pow(1 - a, age) + a), emas[k], bar.close
        )),
        if(bar.close IS NULL, age + 1, 1),
        (13 * avg_gain + bar.gain) / 14,
        (13 * avg_loss + bar.loss) / 14
    FROM stepped JOIN windowed AS bar ON bar.series = stepped.series AND bar.i = stepped.i + 1
)
SELECT *, emas[1] AS ema_5, emas[2] AS ema_15, emas[3] AS ema_30,
    nullif(100 - 100 / (1 + avg_gain / avg_loss), 'NaN') AS rsi
FROM windowed JOIN stepped USING (series, i)
