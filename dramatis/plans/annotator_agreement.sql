-- Rater agreement per leaf emotion over every pair of raters of the same target.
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
, pairs AS (
    SELECT a.emotion, abs(a.v - b.v) AS d, ((a.v >= 1) = (b.v >= 1))::INTEGER AS agree
    FROM vals a
    JOIN vals b
      ON a.line_id = b.line_id AND a."character" = b."character" AND a.emotion = b.emotion
     AND a.annotator_id < b.annotator_id
)
SELECT l.emotion, count(p.d)::BIGINT AS n_pairs, avg(p.d)::DOUBLE AS mean_abs_diff,
       avg(p.agree)::DOUBLE AS presence_agreement
FROM leaves l
LEFT JOIN pairs p USING (emotion)
GROUP BY l.emotion
