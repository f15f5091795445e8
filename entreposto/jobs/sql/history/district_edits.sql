-- The edits that are dated and name a real district.
SELECT cliente_id, alterado_em::DATE AS dia, alterado_em, alteracao_id, p.distrito
FROM clientes_alteracoes a JOIN written_places p ON p.cells = [a.distrito, a.concelho]
WHERE p.distrito IS NOT NULL AND alterado_em::DATE > DATE '1900-01-01'
