SELECT 'landed' AS _load_id, arrived_at AS _loaded_at, file_path AS _source_file,
       fields[1] AS station_id, fields[2] AS station_name, fields[3] AS latitude, fields[4] AS longitude,
       fields[5] AS capacity, fields[6] AS neighborhood, fields[7] AS city_zone, fields[8] AS install_date,
       fields[9] AS status
FROM parsed_lines
WHERE domain = 'stations' AND NOT is_broken
