-- Open nights outside every bookable stay of their listing, in unbroken runs.
WITH current_calendar AS (
    SELECT c.* FROM listing_calendar c
    WHERE NOT EXISTS (SELECT 1 FROM calendar_updates u WHERE u.listing_id = c.listing_id AND u.date = c.date)
    UNION ALL
    SELECT * EXCLUDE (loaded_at) FROM calendar_updates u
    WHERE loaded_at = (SELECT max(loaded_at) FROM calendar_updates v WHERE v.listing_id = u.listing_id AND v.date = u.date)
),
open_nights AS (
    SELECT listing_id, date, greatest(coalesce(max(minimum_nights), 1), 1) AS least, min(maximum_nights) AS most,
           min(price) AS price
    FROM current_calendar GROUP BY listing_id, date HAVING bool_and(coalesce(available, false))
),
runs AS (
    SELECT *, date - CAST(row_number() OVER (PARTITION BY listing_id ORDER BY date) AS INTEGER) AS run FROM open_nights
),
stays AS (
    SELECT listing_id, date AS check_in, least,
           least(date_diff('day', date, max(date) OVER (PARTITION BY listing_id, run)) + 1, coalesce(most, 100000)) AS longest
    FROM runs
),
stranded AS (
    SELECT listing_id, date, price, date - CAST(row_number() OVER (PARTITION BY listing_id ORDER BY date) AS INTEGER) AS run
    FROM open_nights n
    WHERE NOT EXISTS (SELECT 1 FROM stays s WHERE s.listing_id = n.listing_id AND s.longest >= s.least
                      AND n.date >= s.check_in AND n.date < s.check_in + CAST(s.longest AS INTEGER))
)
SELECT listing_id, min(date) AS first_night, max(date) AS last_night, count(*) AS nights, sum(price) AS asking_revenue
FROM stranded GROUP BY listing_id, run
