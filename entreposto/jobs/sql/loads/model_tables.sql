SELECT * FROM (VALUES
    ('dimcliente', true, false), ('dimproduto', false, false), ('dimcalendario', false, false),
    ('dimzona', false, false), ('dimfeedback', false, false), ('tfvendas', true, true),
    ('tfreviews', true, true), ('dimclientehistorico', true, false)
) AS declared(tabela, has_customers, has_measure)
