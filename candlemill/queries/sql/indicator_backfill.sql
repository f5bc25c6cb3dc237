WITH runs AS (
    SELECT DISTINCT published_at::DATE AS run_date FROM bar_updates WHERE isodow(published_at) <= 5
),
bars AS (
    SELECT run_date || symbol AS series, run_date, symbol, date,
        if(isfinite(close), close, NULL) AS close, volume
    FROM runs JOIN (FROM price_bars UNION ALL BY NAME FROM bar_updates)
        ON date < run_date AND coalesce(published_at <= run_date + TIME '21:10:00', true)
    QUALIFY row_number() OVER (
        PARTITION BY run_date, symbol, date ORDER BY published_at DESC NULLS LAST, update_id DESC
    ) = 1
)
SELECT run_date, symbol, i AS n_bars, date, close, sma_30, ema_30, rsi
FROM $indicators
QUALIFY i = max(i) OVER (PARTITION BY series)
