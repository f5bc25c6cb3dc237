SELECT symbol, date, open, high, low, close, volume, update_id, published_at FROM $merged_bars
