-- The scraped calendar with the latest delivered version of each delivered night.
WITH upd_latest AS (
    SELECT listing_id, date, available, reservation_id, price, minimum_nights, maximum_nights, loaded_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY listing_id, date ORDER BY loaded_at DESC) AS rn
        FROM calendar_updates
    ) WHERE rn = 1
),
current_calendar AS (
    SELECT c.listing_id, c.date, c.available, c.reservation_id, c.price, c.minimum_nights, c.maximum_nights
    FROM listing_calendar c
    WHERE NOT EXISTS (SELECT 1 FROM calendar_updates u WHERE u.listing_id = c.listing_id AND u.date = c.date)
    UNION ALL
    SELECT listing_id, date, available, reservation_id, price, minimum_nights, maximum_nights FROM upd_latest
)
SELECT * FROM current_calendar
