-- Each company with its own name and its alternatives, as written.
SELECT company_name, unnest([company_name, alternative_company_name_1, alternative_company_name_2]) AS name
FROM company_aliases
WHERE company_name NOT IN ('', 'N/A')
