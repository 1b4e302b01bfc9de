-- Every gain joined to the calendar rows of the 30 days before it and from it on.
WITH rows AS (SELECT DISTINCT * FROM listing_calendar),
nights AS (SELECT DISTINCT listing_id, date FROM listing_calendar),
changes AS (
    SELECT listing_id, change_at, lower(amenities) AS list, CAST(timezone('UTC', change_at) AS DATE) AS day
    FROM amenities_changelog WHERE change_at IS NOT NULL
),
in_force AS (
    SELECT n.listing_id, n.date, c.list,
           row_number() OVER (PARTITION BY n.listing_id, n.date ORDER BY c.change_at DESC NULLS LAST, c.list DESC NULLS LAST) AS rn
    FROM nights n LEFT JOIN changes c ON c.listing_id = n.listing_id AND c.day <= n.date
),
needles(flag, needle) AS (VALUES
    ('has_air_conditioning', 'air conditioning'), ('has_lockbox', 'lockbox'), ('has_first_aid_kit', 'first aid kit'),
    ('has_wifi', 'wifi'), ('has_essentials', 'essentials'), ('has_long_term_stay_allowed', 'long term stays allowed'),
    ('has_hotwater', 'hot water'), ('has_bed_linens', 'bed linens'), ('has_cooking_basics', 'cooking basics'),
    ('has_kitchen', 'kitchen')),
flags AS (
    SELECT flag, listing_id, date, list LIKE '%' || needle || '%' AS has
    FROM in_force CROSS JOIN needles WHERE rn = 1
),
steps AS (SELECT *, lag(has) OVER (PARTITION BY flag, listing_id ORDER BY date) AS had FROM flags),
gains AS (SELECT flag, listing_id, date FROM steps WHERE has AND NOT had),
near AS (
    SELECT g.flag, r.date < g.date AS earlier, r.reservation_id IS NOT NULL AND r.reservation_id <> 'NULL' AS booked, r.price
    FROM gains g JOIN rows r ON r.listing_id = g.listing_id AND r.date BETWEEN g.date - 30 AND g.date + 29
),
sums AS (
    SELECT flag, earlier, count(*) AS nights, avg(CAST(booked AS INTEGER)) AS occupancy,
           avg(CASE WHEN booked THEN price ELSE 0 END) AS revenue
    FROM near GROUP BY flag, earlier
)
SELECT n.flag, (SELECT count(*) FROM gains g WHERE g.flag = n.flag) AS gains,
       coalesce(b.nights, 0) AS nights_before, coalesce(a.nights, 0) AS nights_after,
       b.occupancy AS occupancy_before, a.occupancy AS occupancy_after,
       b.revenue AS revenue_per_night_before, a.revenue AS revenue_per_night_after
FROM needles n LEFT JOIN sums b ON b.flag = n.flag AND b.earlier LEFT JOIN sums a ON a.flag = n.flag AND NOT a.earlier
