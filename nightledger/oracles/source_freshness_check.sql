-- Latest time of each time-stamped source against 2025-04-08 06:00 UTC.
WITH latest AS (
    SELECT 'generated_reviews' AS relation, max(CAST(review_date AS TIMESTAMP)) AT TIME ZONE 'UTC' AS latest_at FROM generated_reviews
    UNION ALL SELECT 'amenities_changelog', max(change_at) FROM amenities_changelog
    UNION ALL SELECT 'calendar_updates', max(loaded_at) FROM calendar_updates
)
SELECT relation, latest_at,
       (epoch_us(TIMESTAMPTZ '2025-04-08 06:00:00+00') - epoch_us(latest_at)) / 3600000000.0 AS age_hours,
       CASE WHEN (epoch_us(TIMESTAMPTZ '2025-04-08 06:00:00+00') - epoch_us(latest_at)) / 3600000000.0 <= 24
            THEN 'fresh' ELSE 'stale' END AS status
FROM latest
