SELECT domain,
       (SELECT count(*) FROM judged_rows r WHERE r.domain = d.domain) AS raw_rows,
       (SELECT count(*) FROM validated_rows r WHERE r.domain = d.domain) AS validated_rows,
       (SELECT count(*) FROM validated_rows r WHERE r.domain = d.domain AND _dq_passed) AS passing_rows,
       (SELECT count(*) FROM curated_entries c WHERE c.domain = d.domain) AS curated_rows,
       (SELECT count(DISTINCT entity_id) FROM curated_entries c WHERE c.domain = d.domain) AS curated_ids,
       (SELECT count(*) FROM validated_rows r SEMI JOIN curated_entries USING (domain, entity_id)
        WHERE r.domain = d.domain AND NOT _dq_passed) AS curated_now_failing
FROM domains d
