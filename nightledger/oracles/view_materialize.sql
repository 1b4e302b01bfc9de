-- The staged calendar as read back through its view.
SELECT listing_id, date, available AS is_available, reservation_id, price AS nightly_price,
       minimum_nights, maximum_nights
FROM listing_calendar
