-- Each spelling of a date in the store export and the reviews, with the day that it names.
WITH cells AS (
    SELECT data AS cell, regexp_replace(data, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS text
    FROM (SELECT data FROM vendas_fisicas UNION SELECT data FROM reviews)
), heads AS (
    SELECT cell, regexp_extract(text, '^[^ T]*') AS head FROM cells
), parts AS (
    SELECT cell, CASE
        WHEN regexp_full_match(head, '\d{4}-\d\d?-\d\d?') THEN split(head, '-')
        WHEN regexp_full_match(head, '\d\d?-\d\d?-\d{4}') THEN list_reverse(split(head, '-'))
        WHEN regexp_full_match(head, '\d\d?/\d\d?/\d{4}') THEN list_reverse(split(head, '/'))
    END AS ymd
    FROM heads
)
SELECT cell, try_cast(array_to_string(ymd, '-') AS DATE) AS dia FROM parts WHERE ymd[1] <> '0000'
