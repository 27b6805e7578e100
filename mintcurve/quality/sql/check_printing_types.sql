-- Printing types outside of the known ones.
SELECT printing_type, count(*) AS printing_count
FROM card_printings
WHERE printing_type NOT IN ('Normal', 'Reverse Holofoil', 'Holofoil', '1st Edition', 'Unlimited',
                            '1st Edition Holofoil', 'Unlimited Holofoil')
GROUP BY ALL
