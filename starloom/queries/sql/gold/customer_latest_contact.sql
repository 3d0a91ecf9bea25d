SELECT customer_id, person_id, email_address, email_modified_at, address_id, order_modified_at
FROM contact_snapshots
WHERE taken_at = (SELECT max(taken_at) FROM extract_times)
