WITH RECURSIVE raw AS (
    SELECT company_name, 'id' AS kind, company_id AS written FROM companies
    UNION
    SELECT company_name, 'id', company_id FROM tracked_symbols
    UNION
    SELECT company_name, 'symbol', stock_symbol FROM tracked_symbols
    UNION
    SELECT company_name, 'name', unnest([alternative_company_name_1, alternative_company_name_2]) FROM company_aliases
),
traits AS (
    SELECT company_name, kind,
           CASE WHEN kind = 'name' THEN trim(lower(regexp_replace(written, '[^\pL\pN]+', ' ', 'g')))
               ELSE written END AS trait
    FROM raw
    WHERE company_name NOT IN ('', 'N/A') AND written <> 'N/A' AND trait <> ''
),
reachable AS (
    SELECT company_name, company_name AS other FROM raw WHERE company_name NOT IN ('', 'N/A')
    UNION
    SELECT reachable.company_name, b.company_name
    FROM reachable JOIN traits AS a ON a.company_name = other JOIN traits AS b USING (kind, trait)
)
SELECT company_name, min(other) AS group_name, count(DISTINCT other) AS group_size FROM reachable GROUP BY company_name
