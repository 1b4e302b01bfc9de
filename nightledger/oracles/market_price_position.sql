-- Each open night's price against every other listing of the same segment open that night.
WITH current_calendar AS (
    SELECT c.* FROM listing_calendar c
    WHERE NOT EXISTS (SELECT 1 FROM calendar_updates u WHERE u.listing_id = c.listing_id AND u.date = c.date)
    UNION ALL
    SELECT * EXCLUDE (loaded_at) FROM calendar_updates u
    WHERE loaded_at = (SELECT max(loaded_at) FROM calendar_updates v WHERE v.listing_id = u.listing_id AND v.date = u.date)
),
open_nights AS (
    SELECT listing_id, date, min(price) AS price FROM current_calendar GROUP BY listing_id, date
    HAVING bool_and(coalesce(available, false)) AND min(price) IS NOT NULL
),
offers AS (
    SELECT o.*, s.neighborhood, s.room_type, s.accommodates
    FROM open_nights o JOIN (SELECT DISTINCT id, neighborhood, room_type, accommodates FROM listings) s ON s.id = o.listing_id
)
SELECT o.listing_id, o.date, o.neighborhood, o.room_type, o.accommodates, o.price, count(r.price) AS rivals,
       count(*) FILTER (r.price < o.price) AS cheaper_rivals, median(r.price) AS median_rival_price
FROM offers o LEFT JOIN offers r
  ON r.date = o.date AND r.listing_id <> o.listing_id AND r.neighborhood IS NOT DISTINCT FROM o.neighborhood
 AND r.room_type IS NOT DISTINCT FROM o.room_type AND r.accommodates IS NOT DISTINCT FROM o.accommodates
GROUP BY ALL
