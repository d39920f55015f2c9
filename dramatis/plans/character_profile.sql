-- Per screenplay, character and lexicon emotion: targets, mean and highest score (0 when unscored).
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
    SELECT l.script_id, l.line_no, l.text, coalesce(b.credited, l.speaker) AS speaker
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
    SELECT script_id, line_no, speaker AS "character", text FROM resolved WHERE speaker IS NOT NULL
    UNION ALL
    SELECT r.script_id, r.line_no, m."character", r.text
    FROM resolved r
    JOIN (SELECT DISTINCT g.script_id, g.line_no, k.character AS "character"
          FROM narration_grams g JOIN cast_keys k ON k.script_id = g.script_id AND k.key = g.term) m
      ON m.script_id = r.script_id AND m.line_no = r.line_no
    WHERE r.speaker IS NULL
),
entries AS (
    SELECT term, kind, emotion, max(weight) AS weight, len(string_split(term, ' ')) AS n
    FROM (SELECT array_to_string(regexp_extract_all(lower(term),
                     '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+|[\p{P}\p{S}]'), ' ') AS term,
                 kind, CASE WHEN kind = 'emotion' THEN emotion END AS emotion, weight
          FROM emotion_terms
          WHERE kind IN ('negator', 'intensifier') OR (kind = 'emotion' AND emotion IS NOT NULL))
    WHERE term <> ''
    GROUP BY term, kind, emotion
),
longest_entry AS (SELECT max(n) AS m FROM entries),
target_tokens AS (
    SELECT script_id, line_no, "character", regexp_extract_all(lower(text),
               '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+|[\p{P}\p{S}]') AS toks
    FROM targets
),
grams AS (
    SELECT script_id, line_no, "character", p AS pos, n, array_to_string(toks[p:p + n - 1], ' ') AS term
    FROM target_tokens, longest_entry, range(1, len(toks) + 1) r(p), range(1, m + 1) q(n)
    WHERE p + n - 1 <= len(toks)
),
hits AS (
    SELECT g.script_id, g.line_no, g."character", g.pos, g.n, e.kind, e.emotion, e.weight
    FROM grams g JOIN entries e ON e.term = g.term AND e.n = g.n
),
scored AS (
    SELECT h.script_id, h.line_no, h."character", h.emotion,
           CASE WHEN EXISTS (SELECT 1 FROM hits m
                             WHERE m.kind = 'negator' AND m.script_id = h.script_id
                               AND m.line_no = h.line_no AND m."character" = h."character"
                               AND m.pos + m.n = h.pos) THEN 0
                ELSE h.weight * coalesce((SELECT max(m.weight) FROM hits m
                             WHERE m.kind = 'intensifier' AND m.script_id = h.script_id
                               AND m.line_no = h.line_no AND m."character" = h."character"
                               AND m.pos + m.n = h.pos), 1) END AS points
    FROM hits h WHERE h.kind = 'emotion'
),
scores AS (
    SELECT script_id, line_no, "character", emotion, sum(points)::DOUBLE AS score
    FROM scored
    GROUP BY script_id, line_no, "character", emotion
    HAVING sum(points) <> 0
),
target_keys AS (SELECT DISTINCT script_id, line_no, "character" FROM targets)
SELECT k.script_id, k."character", e.emotion, count(*)::BIGINT AS n_targets,
       avg(coalesce(s.score, 0))::DOUBLE AS mean_score,
       max(coalesce(s.score, 0))::DOUBLE AS max_score
FROM target_keys k
CROSS JOIN (SELECT DISTINCT emotion FROM entries WHERE kind = 'emotion') e
LEFT JOIN scores s
  ON s.script_id = k.script_id AND s.line_no = k.line_no AND s."character" = k."character"
 AND s.emotion = e.emotion
GROUP BY k.script_id, k."character", e.emotion
