-- Raw screenplay uploads (the newest upload with content per screenplay) split into scenes,
-- speakers and lines, numbered by physical line.
WITH uploads AS (
    SELECT script_id, body FROM script_files
    WHERE body IS NOT NULL AND NOT regexp_full_match(body, '[\s\p{Z}]*')
    QUALIFY row_number() OVER (PARTITION BY script_id ORDER BY uploaded_at DESC, file_id DESC) = 1
),
raw AS (
    SELECT script_id, (i - 1)::BIGINT AS line_no, parts[i] AS raw
    FROM (SELECT script_id,
                 regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r\n|\r|\n') AS parts
          FROM uploads),
         range(1, len(parts) + 1) r(i)
),
flagged AS (
    SELECT script_id, line_no, raw,
           regexp_matches(raw, '^\s*(第.{1,6}场|INT\.|EXT\.|INT/EXT\.)') AS heading,
           regexp_matches(raw, '^\s{2,}[A-Z][A-Z .''\-]{0,29}(\s*\([A-Z.'' ]+\))?\s*$') AS is_cue
    FROM raw
),
marked AS (
    SELECT script_id, line_no, raw, heading, is_cue,
           sum(heading::INTEGER) OVER (PARTITION BY script_id ORDER BY line_no
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
               AS scene_no,
           lag(CASE WHEN is_cue THEN raw END) OVER (PARTITION BY script_id ORDER BY line_no) AS cue
    FROM flagged
),
cast_keys AS (
    SELECT script_id, key
    FROM (SELECT script_id, unnest(list_prepend(name, coalesce(aliases, []))) AS alias FROM cast_members),
         LATERAL (SELECT array_to_string(regexp_extract_all(lower(alias),
             '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+|[\p{P}\p{S}]'), ' ') AS key)
    WHERE key <> ''
),
kept AS (
    SELECT *,
           regexp_matches(raw, '^\s*([^:：]{1,20}?(?:\s*[（(][^:：）)]*[）)])?|[^\s:：][^:：]*?\([A-Z][A-Z.'' ]*\))\s*[:：]\s*(.*)$')
               OR (script_id, array_to_string(regexp_extract_all(lower(regexp_replace(
                       regexp_extract(raw, '^([^:：]+)[:：]', 1), '\s*[（(][^）)]*[）)]\s*$', '')),
                       '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+|[\p{P}\p{S}]'), ' '))
                  IN (SELECT (script_id, key) FROM cast_keys) AS has_colon,
           regexp_extract(raw, '^([^:：]+)[:：]\s*(.*)$', 1) AS said,
           regexp_extract(raw, '^([^:：]+)[:：]\s*(.*)$', 2) AS speech
    FROM marked
    WHERE NOT heading AND NOT is_cue
      AND NOT regexp_full_match(raw, '[\s\p{Z}]*')
      AND NOT regexp_matches(raw, '^\s*(FADE IN|FADE OUT|FADE TO BLACK|CUT TO|DISSOLVE TO|SMASH CUT TO)\s*[:.]?\s*$|^\s*-\s*\d+\s*-\s*$')
),
named AS (
    SELECT script_id, line_no, scene_no,
           regexp_replace(regexp_replace(
               regexp_replace(CASE WHEN cue IS NOT NULL THEN cue WHEN has_colon THEN said END,
                              '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
               '\s*[（(][^）)]*[）)]\s*$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS speaker,
           CASE WHEN cue IS NULL AND has_colon THEN speech
                ELSE regexp_replace(raw, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END AS text
    FROM kept
)
SELECT script_id, NULL::BIGINT AS line_id, line_no, scene_no, nullif(speaker, '') AS speaker, text
FROM named
WHERE text IS NOT NULL AND NOT regexp_full_match(text, '[\s\p{Z}]*')
