-- The latest live version of every line, speaker cleaned, blank text dropped.
WITH latest AS (
    SELECT line_id, script_id, scene_no, line_no, speaker, text, is_deleted
    FROM utterances
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY version DESC) = 1
),
lines AS (
    SELECT script_id, line_id, line_no, scene_no, text,
           nullif(regexp_replace(
               regexp_replace(
                   regexp_replace(speaker, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
                   '\s*[（(][^）)]*[）)]\s*$', ''),
               '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS speaker
    FROM latest
    WHERE NOT is_deleted AND text IS NOT NULL AND NOT regexp_full_match(text, '[\s\p{Z}]*')
)
SELECT script_id, line_id, line_no, scene_no, speaker, text FROM lines
