-- Clean labels whose line got a version 2+ row written after the label.
WITH leaves AS (
    SELECT DISTINCT lower(trim(emotion)) AS emotion FROM emotions WHERE parent IS NOT NULL
),
labels AS (
    SELECT ann_id, line_id, script_id, line_no, trim("character") AS "character",
           lower(trim(emotion)) AS emotion, intensity, annotator_id, annotated_at
    FROM annotations
),
clean AS (
    SELECT * FROM labels
    WHERE (emotion IN (SELECT emotion FROM leaves) OR emotion = 'neutral')
      AND intensity BETWEEN 0 AND 3
    QUALIFY row_number() OVER (PARTITION BY annotator_id, line_id, "character", emotion
                               ORDER BY annotated_at DESC, ann_id DESC) = 1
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
)
, last_version AS (
    SELECT line_id, arg_max(is_deleted, version) AS deleted FROM utterances GROUP BY line_id
)
SELECT c.ann_id, c.line_id, timezone('UTC', c.annotated_at) AS annotated_at,
       timezone('UTC', max(u.written_at)) AS last_change_at, any_value(d.deleted) AS deleted
FROM clean c
JOIN utterances u
  ON u.line_id = c.line_id AND u.version >= 2 AND u.written_at > c.annotated_at
JOIN last_version d ON d.line_id = c.line_id
GROUP BY c.ann_id, c.line_id, c.annotated_at
