-- The daily moves, and the outliers among them, that each candidate floor keeps.
WITH moves AS (
    SELECT prev_day_price, pct_change_1d < -99 OR pct_change_1d > 1000 AS is_outlier
    FROM price_metrics
    WHERE pct_change_1d IS NOT NULL
)
SELECT floor_price, count(prev_day_price) AS rows_kept,
       count(*) FILTER (is_outlier) AS outliers_kept,
       rows_kept / (SELECT nullif(count(*), 0) FROM moves) AS row_share,
       outliers_kept / (SELECT nullif(count(*), 0) FROM moves WHERE is_outlier) AS outlier_share
FROM (SELECT unnest([0, 0.25, 0.5, 1, 2, 5])::DECIMAL(12, 2) AS floor_price)
LEFT JOIN moves ON prev_day_price >= floor_price
GROUP BY floor_price
