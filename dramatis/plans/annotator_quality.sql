-- Each rater's mean absolute error against the mean of the other raters of a target.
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
, stats AS (
    SELECT *, count(*) OVER w AS k, sum(v) OVER w AS total
    FROM vals
    WINDOW w AS (PARTITION BY line_id, "character", emotion)
),
per_rater AS (
    SELECT annotator_id,
           count(DISTINCT (line_id, "character")) AS n_targets,
           count(DISTINCT (line_id, "character")) FILTER (WHERE k > 1) AS n_compared,
           avg(abs(v - (total - v) / (k - 1))) FILTER (WHERE k > 1) AS mae
    FROM stats
    GROUP BY annotator_id
)
SELECT a.annotator_id, a.is_expert,
       coalesce(p.n_targets, 0)::BIGINT AS n_targets,
       coalesce(p.n_compared, 0)::BIGINT AS n_compared,
       p.mae::DOUBLE AS mae
FROM annotators a
LEFT JOIN per_rater p USING (annotator_id)
