-- Price when the reservation field marks a booking, else 0.
SELECT listing_id, date, reservation_id, price,
       CASE WHEN reservation_id <> 'NULL' THEN price ELSE 0 END AS revenue
FROM listing_calendar
