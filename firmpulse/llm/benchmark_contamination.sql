WITH item_words AS (
    SELECT item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
), doc_words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), item_windows AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest([words[i : i + 9] FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS phrase
    FROM item_words WHERE len(words) > 0
), doc_windows AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - width + 1)) AS first_word,
           unnest([words[i : i + width - 1] FOR i IN generate_series(1, len(words) - width + 1)]) AS phrase
    FROM doc_words, (SELECT DISTINCT width FROM item_windows)
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(first_word, first_word + width)) AS word_no
    FROM doc_windows JOIN item_windows USING (phrase)
), hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM doc_words LEFT JOIN hits USING (doc_id)
