-- Distinct listing-night pairs of the calendar.
SELECT DISTINCT listing_id, date FROM listing_calendar
