-- For each open night, the first later date of its listing that is not open ends the run.
WITH current_calendar AS (
    SELECT c.* FROM listing_calendar c
    WHERE NOT EXISTS (SELECT 1 FROM calendar_updates u WHERE u.listing_id = c.listing_id AND u.date = c.date)
    UNION ALL
    SELECT * EXCLUDE (loaded_at) FROM calendar_updates u
    WHERE loaded_at = (SELECT max(loaded_at) FROM calendar_updates v WHERE v.listing_id = u.listing_id AND v.date = u.date)
),
nights AS (
    SELECT listing_id, date, bool_and(coalesce(available, false)) AS is_open, max(minimum_nights) AS least,
           min(maximum_nights) AS most
    FROM current_calendar GROUP BY listing_id, date
),
lengths AS (
    SELECT n.listing_id, n.date, n.least, n.most,
           (SELECT min(CAST(k AS BIGINT)) FROM range(1, 700) r(k)
            WHERE NOT EXISTS (SELECT 1 FROM nights o WHERE o.is_open AND o.listing_id = n.listing_id
                              AND o.date = n.date + CAST(k AS INTEGER))) AS open_nights
    FROM nights n WHERE n.is_open
)
SELECT listing_id, date AS check_in, open_nights, greatest(coalesce(least, 1), 1) AS shortest_stay,
       least(open_nights, coalesce(most, open_nights)) AS longest_stay
FROM lengths
WHERE least(open_nights, coalesce(most, open_nights)) >= greatest(coalesce(least, 1), 1)
