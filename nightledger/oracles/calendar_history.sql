-- Versions of each calendar night; a delivery that repeats the single row in force is no new version.
WITH delivered AS (SELECT DISTINCT * FROM calendar_updates),
scraped AS (SELECT DISTINCT * FROM listing_calendar),
all_versions AS (
    SELECT listing_id, date, loaded_at AS valid_from,
           to_json([available::VARCHAR, reservation_id, price::VARCHAR, minimum_nights::VARCHAR, maximum_nights::VARCHAR])::VARCHAR AS content
    FROM delivered
    UNION ALL
    SELECT listing_id, date, NULL,
           string_agg(to_json([available::VARCHAR, reservation_id, price::VARCHAR, minimum_nights::VARCHAR, maximum_nights::VARCHAR])::VARCHAR, ' and ')
    FROM scraped GROUP BY listing_id, date
),
changes AS (
    SELECT listing_id, date, valid_from FROM (
        SELECT *, lag(content) OVER (PARTITION BY listing_id, date ORDER BY valid_from NULLS FIRST) AS before FROM all_versions
    ) WHERE before IS NULL OR before <> content
),
spans AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY listing_id, date ORDER BY valid_from NULLS FIRST) AS valid_to FROM changes
)
SELECT s.listing_id, s.date, c.available, c.reservation_id, c.price, c.minimum_nights, c.maximum_nights,
       s.valid_from, s.valid_to, s.valid_to IS NULL AS is_current
FROM spans s JOIN scraped c ON s.valid_from IS NULL AND c.listing_id = s.listing_id AND c.date = s.date
UNION ALL
SELECT s.listing_id, s.date, d.available, d.reservation_id, d.price, d.minimum_nights, d.maximum_nights,
       s.valid_from, s.valid_to, s.valid_to IS NULL
FROM spans s JOIN delivered d ON d.loaded_at = s.valid_from AND d.listing_id = s.listing_id AND d.date = s.date
