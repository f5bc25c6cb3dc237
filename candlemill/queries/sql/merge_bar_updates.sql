SELECT symbol, date, open, high, low, close, volume, action, update_id FROM $merged_bars
