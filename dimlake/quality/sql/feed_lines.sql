-- The non-blank lines of both feeds; record is null where a line is no JSON object.
SELECT feed, file_path, line_no, line_text,
       regexp_full_match(file_path, pattern) AS in_pattern,
       CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{')
            THEN line_text END AS record
FROM (
    SELECT 'log' AS feed, 'log_data/[^/]*/[^/]*/[^/]*\.json' AS pattern, * FROM log_lines
    UNION ALL
    SELECT 'song', 'song_data/[^/]*/[^/]*/[^/]*/[^/]*\.json', * FROM song_lines
)
WHERE regexp_matches(line_text, '[^ \t]')
