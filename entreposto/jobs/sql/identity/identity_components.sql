-- Every record takes the lowest label among its neighbours, until no label changes.
WITH RECURSIVE records AS (
    SELECT *, row_number() OVER (ORDER BY fonte_id, origem_id) AS node FROM customer_records
), links AS (
    SELECT node AS a, min(node) OVER (PARTITION BY nif_key) AS b
    FROM records WHERE nif_key IS NOT NULL
    UNION
    SELECT node, min(node) OVER (PARTITION BY email_key) FROM records WHERE email_key IS NOT NULL
), edges AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), spread(node, label) USING KEY (node) AS (
    SELECT node, node FROM records
    UNION ALL
    SELECT e.b, min(changed.label)
    FROM spread changed JOIN edges e ON e.a = changed.node
    JOIN recurring.spread held ON held.node = e.b AND changed.label < held.label
    GROUP BY e.b
)
SELECT r.fonte_id, r.origem_id, head.fonte_id AS grupo_fonte, head.origem_id AS grupo_origem,
    count(*) OVER (PARTITION BY s.label) AS tamanho
FROM records r JOIN spread s USING (node) JOIN records head ON head.node = s.label
