-- Distinct changes per UTC day of edit time, with late first arrivals and the largest delay.
WITH changes AS (
    SELECT DISTINCT line_id, version, written_at, ingested_at FROM utterances
)
SELECT CAST(timezone('UTC', written_at) AS DATE) AS day,
       count(*)::BIGINT AS n_changes,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(written_at) > 86400000000)::BIGINT
           AS n_late,
       max((epoch_us(ingested_at) - epoch_us(written_at)) // 1000000)::BIGINT AS max_delay_s
FROM changes
GROUP BY 1
