-- Stays per listing and reservation code.
WITH booked AS (
    SELECT DISTINCT listing_id, reservation_id, date, price FROM listing_calendar
    WHERE reservation_id IS NOT NULL AND reservation_id <> 'NULL'
)
SELECT listing_id, reservation_id, min(date) AS first_night, max(date) AS last_night,
       count(DISTINCT date) AS nights, sum(price) AS revenue
FROM booked GROUP BY listing_id, reservation_id
