-- Latest delivered version of every delivered night.
WITH upd_latest AS (
    SELECT listing_id, date, available, reservation_id, price, minimum_nights, maximum_nights, loaded_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY listing_id, date ORDER BY loaded_at DESC) AS rn
        FROM calendar_updates
    ) WHERE rn = 1
)
SELECT * FROM upd_latest
