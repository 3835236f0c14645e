SELECT request_id, input_addr, cleaned, kind, (cleaned IN (SELECT id FROM clusters)) IS TRUE AS known
FROM cleaned_requests
