WITH routed AS (
    SELECT DISTINCT *, regexp_extract(file_path, '(stations|bikes|users|rentals)_(master|inc)\.csv$', 1) AS domain
    FROM landing_lines
    WHERE line_no <> 1 AND trim(line, ' ') <> ''
),
cut AS (
    SELECT *, regexp_extract_all(line || ',', ' *("([^"]|"")*" *|[^ ",][^,]*)?,') AS pieces
    FROM routed WHERE domain <> ''
),
trimmed AS (SELECT *, [trim(piece[:-2], ' ') FOR piece IN pieces] AS texts FROM cut)
SELECT file_path, line_no, arrived_at, line, domain,
       array_to_string(pieces, '') IS DISTINCT FROM line || ',' AS is_broken,
       [if(value IN ('', 'NULL', 'null'), NULL, value)
        FOR value IN [if(text LIKE '"%', replace(text[2:-2], '""', '"'), text) FOR text IN texts]] AS fields
FROM trimmed
