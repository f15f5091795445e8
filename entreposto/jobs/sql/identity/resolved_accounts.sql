SELECT c.*, r.sk
FROM customer_records c JOIN resolve_identity_online r ON c.origem_id = r.cliente_id
WHERE c.fonte_id = 0
