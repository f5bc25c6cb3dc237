SELECT symbol, col_a, col_b, corr
FROM $correlation_matrix
WHERE col_a < col_b AND list_has_all(['close', 'high', 'low', 'open'], [col_a, col_b])
    AND corr >= 0.985
