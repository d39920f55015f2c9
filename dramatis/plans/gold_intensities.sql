-- Rater consensus per current target and leaf emotion: the mean value over the target's raters,
-- 0 for a rater who saw the target without the emotion.
WITH leaves AS (
    SELECT DISTINCT lower(trim(emotion)) AS emotion FROM emotions WHERE parent IS NOT NULL
),
labels AS (
    SELECT ann_id, line_id, script_id, line_no, trim("character") AS "character",
           lower(trim(emotion)) AS emotion, intensity, annotator_id, annotated_at
    FROM annotations
),
latest_labels AS (
    SELECT * FROM labels
    WHERE (emotion IN (SELECT emotion FROM leaves) OR emotion = 'neutral')
      AND intensity BETWEEN 0 AND 3
    QUALIFY row_number() OVER (PARTITION BY annotator_id, line_id, "character", emotion
                               ORDER BY annotated_at DESC, ann_id DESC) = 1
),
clean AS (
    -- Labels of a text that was edited or deleted afterwards say nothing about the current one.
    SELECT * FROM latest_labels c
    WHERE NOT EXISTS (SELECT 1 FROM utterances u WHERE u.line_id = c.line_id AND u.version >= 2
                                                   AND u.written_at > c.annotated_at)
),
raters AS (SELECT DISTINCT line_id, "character", annotator_id FROM clean),
vals AS (
    SELECT r.line_id, r."character", r.annotator_id, l.emotion,
           coalesce(c.intensity, 0) AS v
    FROM raters r
    CROSS JOIN leaves l
    LEFT JOIN clean c
      ON c.line_id = r.line_id AND c."character" = r."character"
     AND c.annotator_id = r.annotator_id AND c.emotion = l.emotion
),
lines AS (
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
narration_tokens AS (
    SELECT script_id, line_no, regexp_extract_all(lower(text),
               '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+|[\p{P}\p{S}]') AS toks
    FROM resolved WHERE speaker IS NULL
),
longest_name AS (SELECT max(len(string_split(key, ' '))) AS m FROM cast_keys),
narration_grams AS (
    SELECT script_id, line_no, array_to_string(toks[p:p + n - 1], ' ') AS term
    FROM narration_tokens, longest_name, range(1, len(toks) + 1) r(p), range(1, m + 1) q(n)
    WHERE p + n - 1 <= len(toks)
),
targets AS (
    SELECT script_id, line_id, line_no, scene_no, speaker AS "character", text, 'speaker' AS via
    FROM resolved WHERE speaker IS NOT NULL
    UNION ALL
    SELECT r.script_id, r.line_id, r.line_no, r.scene_no, m."character", r.text, 'mention' AS via
    FROM resolved r
    JOIN (SELECT DISTINCT g.script_id, g.line_no, k.character AS "character"
          FROM narration_grams g JOIN cast_keys k ON k.script_id = g.script_id AND k.key = g.term) m
      ON m.script_id = r.script_id AND m.line_no = r.line_no
    WHERE r.speaker IS NULL
),
consensus AS (
    SELECT line_id, "character", emotion, avg(v) AS intensity FROM vals GROUP BY ALL
),
keys AS (SELECT DISTINCT line_id, script_id, line_no, "character" FROM targets)
SELECT k.script_id, k.line_no, k."character", c.emotion, c.intensity
FROM consensus c JOIN keys k ON k.line_id = c.line_id AND k."character" = c."character"
