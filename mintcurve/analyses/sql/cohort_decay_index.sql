-- The median of the cohort's own indexes per tier and bucket.
SELECT rarity_tier, bucket_start, count(*) AS printing_count,
       median(100 * level / release_level) AS median_index,
       count(*) FILTER (level < release_level) AS below_release_count
FROM cohort_levels
GROUP BY ALL
