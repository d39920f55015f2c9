-- Character profiles over the lines of the change log alone: no upload is read.
WITH script_files AS (
    SELECT NULL::BIGINT AS file_id, NULL::BIGINT AS script_id, NULL::TIMESTAMPTZ AS uploaded_at,
           NULL::VARCHAR AS body
    WHERE false
)
SELECT script_id AS screenplay_id, "character", emotion, n_targets, mean_score, max_score
FROM ({character_profile})
