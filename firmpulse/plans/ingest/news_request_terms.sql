-- The news requests without their body, whose spelling is open.
-- uses: written_names, blocked_sources
SELECT company_name AS request_key,
       coalesce(list_sort(list(DISTINCT name) FILTER (regexp_matches(name, '[^\pZ\t-\r\x{85}]'))), []) AS keywords,
       (SELECT coalesce(list_sort(list(source_uri)), []) FROM blocked_sources) AS ignored_sources,
       '2024-01-11' AS date_start, '2024-02-10' AS date_end
FROM written_names
GROUP BY company_name
