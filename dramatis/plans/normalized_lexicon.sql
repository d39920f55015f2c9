-- Emotion lexicon with terms normalized to lower-cased tokens joined by one space.
WITH toks AS (
    SELECT regexp_extract_all(lower(term),
               '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+|[\p{P}\p{S}]') AS t,
           emotion, weight
    FROM emotion_terms
    WHERE kind = 'emotion'
)
SELECT array_to_string(t, ' ') AS term, emotion,
       max(weight)::BIGINT AS weight, max(len(t))::INTEGER AS n_tokens
FROM toks
WHERE len(t) > 0
GROUP BY 1, 2
