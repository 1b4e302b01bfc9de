-- Stays and their revenue per month of the first night and stay length in nights.
WITH booked AS (
    SELECT DISTINCT listing_id, reservation_id, date, price FROM listing_calendar
    WHERE reservation_id IS NOT NULL AND reservation_id <> 'NULL'
),
stays AS (
    SELECT listing_id, reservation_id, min(date) AS first_night, count(DISTINCT date) AS nights,
           sum(price) AS revenue
    FROM booked GROUP BY listing_id, reservation_id
)
SELECT CAST(date_trunc('month', first_night) AS DATE) AS month, nights, count(*) AS stays, sum(revenue) AS revenue
FROM stays GROUP BY CAST(date_trunc('month', first_night) AS DATE), nights
