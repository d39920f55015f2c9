-- Terms that raters' labels tie to an emotion in spoken lines where the lexicon sees none.
WITH lines AS (
    SELECT t.script_id, t.line_no, t."character", g.emotion, (g.intensity >= 0.5)::BIGINT AS shown,
           regexp_extract_all(lower(t.text), '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+|[\p{P}\p{S}]') AS toks
    FROM ({line_targets}) t
    JOIN ({gold_intensities}) g
      ON g.script_id = t.script_id AND g.line_no = t.line_no AND g."character" = t."character"
    WHERE t.via = 'speaker'
      AND NOT EXISTS (SELECT 1 FROM ({target_scores}) s
                      WHERE s.script_id = t.script_id AND s.line_no = t.line_no
                        AND s."character" = t."character" AND s.emotion = g.emotion)
),
totals AS (SELECT emotion, count(*) AS n, sum(shown) AS s FROM lines GROUP BY emotion),
terms AS (
    SELECT DISTINCT script_id, line_no, "character", emotion, shown, array_to_string(toks[p:p + k - 1], ' ') AS term
    FROM lines, range(1, len(toks) + 1) r(p), range(1, 4) q(k)
    WHERE p + k - 1 <= len(toks)
      AND NOT regexp_matches(array_to_string(toks[p:p + k - 1], ' '), '[\p{P}\p{S}]')
),
counts AS (
    SELECT term, emotion, count(*) AS a_n, sum(shown) AS a_s FROM terms
    WHERE (term, emotion) NOT IN (SELECT (term, emotion) FROM ({normalized_lexicon}) WHERE emotion IS NOT NULL)
    GROUP BY term, emotion
),
cells AS (
    SELECT c.term, c.emotion, a_n, a_s, t.n, t.s,
           unnest([a_s, a_n - a_s, t.s - a_s, t.n - a_n - t.s + a_s])::DOUBLE AS seen,
           unnest([a_n * t.s, a_n * (t.n - t.s), (t.n - a_n) * t.s, (t.n - a_n) * (t.n - t.s)])::DOUBLE / t.n AS expected
    FROM counts c JOIN totals t ON t.emotion = c.emotion
    WHERE a_n < t.n AND a_s * (t.n - a_n) > (t.s - a_s) * a_n
)
SELECT term, emotion, any_value(a_n)::BIGINT AS n_lines, any_value(a_s)::BIGINT AS n_shown,
       2 * sum(CASE WHEN seen > 0 THEN seen * ln(seen / expected) ELSE 0 END) AS g2
FROM cells GROUP BY term, emotion
