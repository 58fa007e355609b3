-- Each listed advertiser id once.
SELECT DISTINCT advertiser_id FROM advertiser_ids
