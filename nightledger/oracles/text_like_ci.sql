-- Case-insensitive pattern match with '_' as a one-character wildcard.
SELECT id AS listing_id, host_verifications, lower(host_verifications) LIKE '%government_id%' AS matches
FROM listings
