SELECT file_path AS _source_file, domain, count(*) AS rows_loaded, count(DISTINCT fields[1]) AS distinct_ids,
       sum(expected_fields - list_count(fields[:expected_fields]))::BIGINT AS null_fields
FROM parsed_lines JOIN domains USING (domain)
WHERE NOT is_broken
GROUP BY ALL
