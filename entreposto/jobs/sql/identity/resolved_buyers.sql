SELECT c.*, r.sk, r.via
FROM customer_records c JOIN resolve_identity_store r ON c.origem_id = r.linha
WHERE c.fonte_id = 1
