-- uses: written_names
SELECT DISTINCT company_name, trim(lower(regexp_replace(name, '[^\pL\pN]+', ' ', 'g'))) AS phrase
FROM written_names
WHERE phrase <> ''
