-- Each distinct export line with its unquoted fields and its verdict.
WITH split AS (
    SELECT DISTINCT file_name, line_no, line_text,
           [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM order_export_lines
), timed AS (
    SELECT *, if(strftime(try_cast(fields[4] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
                 = fields[4], try_cast(fields[4] AS TIMESTAMP), NULL) AS purchased
    FROM split
)
SELECT *, CASE WHEN coalesce(line_text, '') = '' THEN 'blank'
               WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){8}') THEN 'malformed'
               WHEN fields[1] = 'order_id' THEN 'header'
               WHEN fields[1] IS NULL OR fields[2] IS NULL THEN 'missing_key'
               WHEN fields[4] IS NOT NULL AND purchased IS NULL THEN 'bad_time'
               ELSE 'ok' END AS verdict
FROM timed
