-- The calendar rebuilt as it stood after each delivery, and just before it.
WITH deliveries AS (SELECT DISTINCT CAST(timezone('UTC', loaded_at) AS DATE) AS delivered_on FROM calendar_updates),
cuts AS (
    SELECT delivered_on, delivered_on AS upto, true AS own FROM deliveries
    UNION ALL SELECT delivered_on, delivered_on - 1, false FROM deliveries
),
latest AS (
    SELECT c.delivered_on, c.own, u.listing_id, u.date, arg_max(u.price, u.loaded_at) AS price,
           max(u.loaded_at) AS loaded_at
    FROM cuts c JOIN calendar_updates u ON CAST(timezone('UTC', u.loaded_at) AS DATE) <= c.upto
    GROUP BY ALL
),
calendar AS (
    SELECT l.delivered_on, l.own, l.listing_id, l.date, u.price, u.reservation_id
    FROM latest l JOIN calendar_updates u USING (listing_id, date, loaded_at)
    UNION ALL
    SELECT c.delivered_on, c.own, s.listing_id, s.date, s.price, s.reservation_id
    FROM cuts c CROSS JOIN listing_calendar s
    WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.delivered_on = c.delivered_on AND l.own = c.own
                      AND l.listing_id = s.listing_id AND l.date = s.date)
),
booked AS (
    SELECT DISTINCT delivered_on, own, date_trunc('month', date) AS month, listing_id, date, price FROM calendar
    WHERE reservation_id IS NOT NULL AND reservation_id <> 'NULL'
),
per_month AS (
    SELECT delivered_on, own, month, count(DISTINCT (listing_id, date)) AS nights, coalesce(sum(price), 0) AS revenue
    FROM booked GROUP BY ALL
),
months AS (SELECT DISTINCT delivered_on, date_trunc('month', date) AS month FROM calendar WHERE own)
SELECT m.delivered_on, CAST(m.month AS DATE) AS month, coalesce(a.nights, 0) AS booked_nights,
       coalesce(a.revenue, 0) AS revenue, coalesce(a.nights, 0) - coalesce(b.nights, 0) AS pickup_nights
FROM months m
LEFT JOIN per_month a ON a.delivered_on = m.delivered_on AND a.month = m.month AND a.own
LEFT JOIN per_month b ON b.delivered_on = m.delivered_on AND b.month = m.month AND NOT b.own
