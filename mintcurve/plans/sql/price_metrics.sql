-- Movement metrics over the eligible, released and priced rows of each printing.
-- A change is rounded in whole numbers: of cents, and of ten-thousandths of a percent.
SELECT * EXCLUDE (gap, week_span, bases, changes),
       changes[1] AS pct_change_1d, changes[2] AS pct_change_7d,
       changes[3] AS pct_below_running_peak,
       (prev_day_price >= 1) IS true AS is_move_material,
       gap AS days_since_prev_observation,
       (gap = 1) IS true AS is_consecutive_day
FROM (
    SELECT *,
           [if(gap = 1, prev_day_price, NULL), if(week_span = 7, prev_week_price, NULL),
            running_peak_price] AS bases,
           [sign(market_price - base) * sign(base)
            * ((abs(market_price - base)::DECIMAL(38, 2) * 200000000 + abs(base) * 100)::HUGEINT
               // nullif(abs(base) * 200, 0)::HUGEINT) / 10000
            FOR base IN bases] AS changes
    FROM (
        SELECT *,
               lag(market_price) OVER series AS prev_day_price,
               lag(market_price, 7) OVER series AS prev_week_price,
               avg(market_price) OVER (series ROWS 6 PRECEDING) AS moving_avg_7d,
               avg(market_price) OVER (series ROWS 29 PRECEDING) AS moving_avg_30d,
               max(market_price) OVER series AS running_peak_price,
               row_number() OVER series AS observation_number,
               price_date - lag(price_date) OVER series AS gap,
               price_date - lag(price_date, 7) OVER series AS week_span
        FROM analysis_population
        WINDOW series AS (PARTITION BY card_printing_key ORDER BY price_date)
    )
)
