SELECT regexp_replace(source_uri, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS source_uri
FROM source_blacklist
WHERE source_uri IS NOT NULL
