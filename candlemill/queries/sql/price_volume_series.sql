WITH bars AS $vendor_bars
SELECT symbol, date, i - 1 AS position, close, volume, day_of_week_num, month_num
FROM $indicators
