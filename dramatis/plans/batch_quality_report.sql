-- Quality counts per landing batch of the utterance change log.
WITH distinct_rows AS (
    SELECT source_file, count(*) AS n_distinct
    FROM (SELECT DISTINCT * FROM utterances)
    GROUP BY source_file
)
SELECT u.source_file,
       count(*)::BIGINT AS n_rows,
       (count(*) - any_value(d.n_distinct))::BIGINT AS n_repeats,
       count(*) FILTER (WHERE NOT u.is_deleted
                        AND (u.text IS NULL OR regexp_full_match(u.text, '\s*')))::BIGINT
           AS n_blank_text,
       count(*) FILTER (WHERE u.is_deleted)::BIGINT AS n_deletes,
       count(*) FILTER (WHERE u.version > 1 AND NOT u.is_deleted)::BIGINT AS n_updates,
       count(*) FILTER (WHERE epoch_us(u.ingested_at) - epoch_us(u.written_at) > 86400000000)::BIGINT
           AS n_late,
       timezone('UTC', min(u.ingested_at)) AS first_ingested,
       timezone('UTC', max(u.ingested_at)) AS last_ingested
FROM utterances u
JOIN distinct_rows d USING (source_file)
GROUP BY u.source_file
