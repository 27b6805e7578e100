-- The checks of the intermediate and mart layers.
SELECT *, if(check_kind = 'bounds' OR target = 'set_release_date', 'warn', 'error') AS severity,
       if(failures = 0, 'pass', severity) AS status
FROM (
    SELECT relation, 'not_null' AS check_kind, target, failures
    FROM (
        SELECT 'card_printings' AS relation,
               count(*) - count(COLUMNS(['card_printing_key', 'product_id', 'printing_type',
                                         'set_release_date']))
        FROM card_printings
        UNION ALL BY NAME
        SELECT 'printing_dimension' AS relation,
               count(*) - count(COLUMNS(['card_printing_key', 'printing_type']))
        FROM printing_dimension
        UNION ALL BY NAME
        SELECT 'price_snapshots' AS relation,
               count(*) - count(COLUMNS(['card_printing_key', 'price_date', 'has_market_price']))
        FROM price_snapshots
        UNION ALL BY NAME
        SELECT 'daily_price_fact' AS relation,
               count(*) - count(COLUMNS(['card_printing_key', 'price_date', 'is_presale']))
        FROM daily_price_fact
        UNION ALL BY NAME
        SELECT 'price_metrics' AS relation,
               count(*) - count(COLUMNS(['card_printing_key', 'price_date']))
        FROM price_metrics
    ) UNPIVOT (failures FOR target IN (COLUMNS(* EXCLUDE (relation))))
    UNION ALL
    SELECT 'card_printings', 'unique', 'card_printing_key', count(*)
    FROM (SELECT 1 FROM card_printings GROUP BY card_printing_key HAVING count(*) > 1)
    UNION ALL
    SELECT 'printing_dimension', 'unique', 'card_printing_key', count(*)
    FROM (SELECT 1 FROM printing_dimension GROUP BY card_printing_key HAVING count(*) > 1)
    UNION ALL
    SELECT 'price_snapshots', 'grain', 'price_date', count(*)
    FROM (SELECT 1 FROM price_snapshots GROUP BY card_printing_key, price_date HAVING count(*) > 1)
    UNION ALL
    SELECT 'daily_price_fact', 'grain', 'price_date', count(*)
    FROM (SELECT 1 FROM daily_price_fact GROUP BY card_printing_key, price_date HAVING count(*) > 1)
    UNION ALL
    SELECT 'price_metrics', 'grain', 'price_date', count(*)
    FROM (SELECT 1 FROM price_metrics GROUP BY card_printing_key, price_date HAVING count(*) > 1)
    UNION ALL
    SELECT 'price_snapshots', 'relationship', 'card_printing_key', count(*)
    FROM price_snapshots ANTI JOIN card_printings USING (card_printing_key)
    UNION ALL
    SELECT 'daily_price_fact', 'relationship', 'card_printing_key', count(*)
    FROM daily_price_fact ANTI JOIN printing_dimension USING (card_printing_key)
    UNION ALL
    SELECT 'card_printings', 'accepted_values', 'printing_type', count(*) FROM check_printing_types
    UNION ALL
    SELECT 'daily_price_fact', 'date_gaps', 'price_date', count(*) FROM check_date_gaps
    UNION ALL
    SELECT 'price_metrics', 'bounds', 'pct_change_1d', count(*)
    FROM check_move_bounds WHERE metric = 'pct_change_1d'
    UNION ALL
    SELECT 'price_metrics', 'bounds', 'pct_change_7d', count(*)
    FROM check_move_bounds WHERE metric = 'pct_change_7d'
)
