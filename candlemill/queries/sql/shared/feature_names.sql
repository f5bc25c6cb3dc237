-- The 14 features with their place in a list of features, from 1.
SELECT * FROM unnest([
    'close', 'variation_pct', 'sma_5', 'sma_15', 'sma_30', 'ema_5', 'ema_15', 'ema_30', 'rsi',
    'volume', 'vol_variation_pct', 'vol_variation_pct_10', 'day_of_week_num', 'month_num'
]) WITH ORDINALITY AS names(feature, k)
