SELECT file_path, line_no, domain,
       if(is_broken, 'BROKEN_QUOTE', if(len(fields) < expected_fields, 'TOO_FEW_FIELDS', 'TOO_MANY_FIELDS')) AS reason,
       if(is_broken, NULL, len(fields))::INT AS field_count, NOT is_broken AS loaded, line
FROM parsed_lines JOIN domains USING (domain)
WHERE is_broken OR len(fields) <> expected_fields
