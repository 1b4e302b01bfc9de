-- Calendar rows inner-joined to listing rows on the listing id.
SELECT c.listing_id, c.date, c.price AS nightly_price, l.name AS listing_name, l.host_id
FROM listing_calendar c JOIN listings l ON c.listing_id = l.id
