SELECT file_path,
       nullif(regexp_extract(file_path, '(stations|bikes|users|rentals)_(master|inc)\.csv$', 1), '') AS domain,
       nullif(regexp_extract(file_path, '(stations|bikes|users|rentals)_(master|inc)\.csv$', 2), '') AS load_kind,
       min(arrived_at) AS arrived_at,
       count(DISTINCT line_no) FILTER (line_no <> 1) AS body_lines
FROM landing_lines
GROUP BY file_path
