-- The lines of every screenplay: the current lines of the change log and, for screenplays that have
-- none, the lines of their newest upload.
SELECT script_id, line_id, line_no, scene_no, speaker, text FROM ({current_lines})
UNION ALL
SELECT script_id, line_id, line_no, scene_no, speaker, text FROM ({segmented_lines})
WHERE script_id NOT IN (SELECT script_id FROM ({current_lines}))
