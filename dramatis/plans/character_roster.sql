-- Speaking characters per screenplay with line counts, plus credited cast members who never speak.
WITH lines AS (
    {screenplay_lines}
),
cast_base AS (
    SELECT script_id, regexp_replace(name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS character, aliases
    FROM cast_members
),
cast_keys AS (
    SELECT DISTINCT script_id, character, key, is_alias FROM (
        SELECT script_id, character, character AS alias, false AS is_alias FROM cast_base
        UNION ALL
        SELECT script_id, character, unnest(aliases) AS alias, true AS is_alias FROM cast_base
    ), LATERAL (SELECT array_to_string(regexp_extract_all(lower(alias),
           '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+|[\p{P}\p{S}]'), ' ') AS key)
    WHERE key <> ''
),
best_name AS (
    SELECT script_id, key, arg_min(character, (is_alias, character)) AS credited
    FROM cast_keys GROUP BY script_id, key
),
resolved AS (
    SELECT l.script_id, l.line_id, l.line_no, l.scene_no, l.text, coalesce(b.credited, l.speaker) AS speaker
    FROM lines l
    LEFT JOIN best_name b
      ON b.script_id = l.script_id
     AND b.key = array_to_string(regexp_extract_all(lower(l.speaker),
             '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+|[\p{P}\p{S}]'), ' ')
),
spoken AS (
    SELECT script_id, speaker AS "character", count(*)::BIGINT AS n_lines, min(line_no) AS first_line
    FROM resolved WHERE speaker IS NOT NULL GROUP BY script_id, speaker
)
SELECT * FROM spoken
UNION ALL
SELECT DISTINCT c.script_id, c.character AS "character", 0::BIGINT AS n_lines, NULL::BIGINT AS first_line
FROM cast_base c
WHERE NOT EXISTS (SELECT 1 FROM spoken s WHERE s.script_id = c.script_id AND s."character" = c.character)
