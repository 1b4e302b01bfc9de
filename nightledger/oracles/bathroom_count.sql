-- First unsigned integer or decimal in the bathroom text, as a double.
SELECT id AS listing_id, bathrooms_text,
       TRY_CAST(NULLIF(regexp_extract(bathrooms_text, '[0-9]+(\.[0-9]+)?'), '') AS DOUBLE) AS bathrooms
FROM listings
