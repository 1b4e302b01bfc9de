-- Staged calendar nights on or after 2025-04-07 minus 7 days.
SELECT listing_id, date, available AS is_available, reservation_id, price AS nightly_price,
       minimum_nights, maximum_nights
FROM listing_calendar
WHERE date >= DATE '2025-04-07' - INTERVAL 7 DAY
