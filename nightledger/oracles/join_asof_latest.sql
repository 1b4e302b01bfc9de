-- One change per night: the greatest instant whose UTC day is on or before it.
WITH nights AS (SELECT DISTINCT listing_id, date FROM listing_calendar),
changes AS (
    SELECT listing_id, change_at, CAST(timezone('UTC', change_at) AS DATE) AS change_date, amenities AS amenities_json
    FROM amenities_changelog WHERE change_at IS NOT NULL
),
ranked AS (
    SELECT n.listing_id, n.date, c.change_at, c.amenities_json,
           row_number() OVER (PARTITION BY n.listing_id, n.date
                              ORDER BY c.change_at DESC NULLS LAST, c.amenities_json DESC NULLS LAST) AS rn
    FROM nights n LEFT JOIN changes c ON c.listing_id = n.listing_id AND c.change_date <= n.date
)
SELECT listing_id, date, change_at, amenities_json FROM ranked WHERE rn = 1
