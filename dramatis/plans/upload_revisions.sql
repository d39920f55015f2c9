-- Lines added and removed between consecutive uploads of each screenplay, comparing the two
-- uploads as multisets of (speaker, text) lines.
WITH uploads AS (
    -- Every upload with content is segmented on its own, keyed by its file id.
    SELECT file_id AS script_id, body FROM script_files WHERE body IS NOT NULL AND NOT regexp_full_match(body, '[\s\p{Z}]*')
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
kept AS (
    SELECT *,
           regexp_matches(raw, '^\s*([^:：]{1,20}?(?:\s*[（(][^:：）)]*[）)])?|[^\s:：][^:：]*?\([A-Z][A-Z.'' ]*\))\s*[:：]\s*(.*)$') AS has_colon,
           regexp_extract(raw, '^\s*([^:：]{1,20}?(?:\s*[（(][^:：）)]*[）)])?|[^\s:：][^:：]*?\([A-Z][A-Z.'' ]*\))\s*[:：]\s*(.*)$', 1) AS said,
           regexp_extract(raw, '^\s*([^:：]{1,20}?(?:\s*[（(][^:：）)]*[）)])?|[^\s:：][^:：]*?\([A-Z][A-Z.'' ]*\))\s*[:：]\s*(.*)$', 2) AS speech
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
),
segmented AS (
    SELECT script_id AS file_id, nullif(speaker, '') AS speaker, text
    FROM named
    WHERE text IS NOT NULL AND NOT regexp_full_match(text, '[\s\p{Z}]*')
),
pairs AS (
    SELECT * FROM (
        SELECT script_id, file_id,
               lag(file_id) OVER (PARTITION BY script_id ORDER BY uploaded_at, file_id) AS previous_file_id
        FROM script_files WHERE body IS NOT NULL AND NOT regexp_full_match(body, '[\s\p{Z}]*'))
    WHERE previous_file_id IS NOT NULL
),
counts AS (
    SELECT file_id, coalesce(speaker, '') AS speaker, text, count(*) AS n
    FROM segmented GROUP BY file_id, coalesce(speaker, ''), text
),
cur AS (
    SELECT p.script_id, p.file_id, p.previous_file_id, c.speaker, c.text, c.n
    FROM pairs p JOIN counts c ON c.file_id = p.file_id
),
prev AS (
    SELECT p.script_id, p.file_id, p.previous_file_id, c.speaker, c.text, c.n AS n_prev
    FROM pairs p JOIN counts c ON c.file_id = p.previous_file_id
),
both_sides AS (
    SELECT coalesce(cur.file_id, prev.file_id) AS file_id,
           coalesce(cur.previous_file_id, prev.previous_file_id) AS previous_file_id,
           coalesce(cur.n, 0) AS n, coalesce(prev.n_prev, 0) AS n_prev
    FROM cur FULL OUTER JOIN prev
      ON cur.file_id = prev.file_id AND cur.previous_file_id = prev.previous_file_id
     AND cur.speaker = prev.speaker AND cur.text = prev.text
)
SELECT p.script_id, p.file_id, p.previous_file_id,
       coalesce(sum(b.n), 0)::BIGINT AS n_lines,
       coalesce(sum(b.n_prev), 0)::BIGINT AS n_previous_lines,
       coalesce(sum(greatest(b.n - b.n_prev, 0)), 0)::BIGINT AS n_added,
       coalesce(sum(greatest(b.n_prev - b.n, 0)), 0)::BIGINT AS n_removed
FROM pairs p
LEFT JOIN both_sides b ON b.file_id = p.file_id AND b.previous_file_id = p.previous_file_id
GROUP BY p.script_id, p.file_id, p.previous_file_id
