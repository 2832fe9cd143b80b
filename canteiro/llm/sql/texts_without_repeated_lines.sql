-- Every text without the lines that share four fifths of their distinct words with an earlier line.
WITH lines AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY doc_id, line_no) AS place,
        list_distinct(regexp_extract_all(lower(line), '[^\x20\x09-\x0D]+')) AS words
    FROM (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents))),
tokens AS (SELECT place, len(words) AS size, unnest(words) AS word FROM lines),
repeated AS (
    SELECT DISTINCT a.place
    FROM tokens a JOIN tokens b
        ON a.word = b.word AND b.place < a.place AND 5 * a.size >= 4 * b.size AND 5 * b.size >= 4 * a.size
    GROUP BY a.place, b.place, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*)))
SELECT doc_id,
    CASE WHEN count(line) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (repeated.place IS NULL), '') END AS text,
    count(line) AS n_lines, count(repeated.place) AS n_removed
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN repeated ON repeated.place = lines.place
GROUP BY doc_id
