-- Valid, current rater labels: trimmed, taxonomy and range checked, latest resubmission kept.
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
)
SELECT ann_id, line_id, script_id, line_no, "character", emotion, intensity, annotator_id,
       timezone('UTC', annotated_at) AS annotated_at
FROM clean
