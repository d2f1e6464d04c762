-- Pages of every file: valid UTF-8 content split at form feeds; one quarantine row for undecodable files.
WITH f AS (SELECT path, try(decode(content)) AS t FROM doc_files)
SELECT path AS doc_id, CAST(generate_subscripts(string_split(t, chr(12)), 1) AS INTEGER) AS page_no,
       unnest(string_split(t, chr(12))) AS text, CAST(NULL AS VARCHAR) AS error
FROM f WHERE t IS NOT NULL
UNION ALL
SELECT path, NULL, NULL, 'content is not valid UTF-8' FROM f WHERE t IS NULL
