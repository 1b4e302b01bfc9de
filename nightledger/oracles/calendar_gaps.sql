-- Runs of missing nights strictly inside each listing's calendar span.
WITH days AS (SELECT DISTINCT listing_id, date FROM listing_calendar WHERE date IS NOT NULL),
nexts AS (
    SELECT a.listing_id, a.date AS before_gap, min(b.date) AS after_gap
    FROM days a JOIN days b ON a.listing_id = b.listing_id AND b.date > a.date
    GROUP BY a.listing_id, a.date
)
SELECT listing_id, before_gap + 1 AS gap_start, after_gap - 1 AS gap_end,
       CAST(after_gap - before_gap - 1 AS BIGINT) AS missing_nights
FROM nexts WHERE after_gap - before_gap > 1
