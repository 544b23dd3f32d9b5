-- uses: payload_objects
WITH RECURSIVE given AS (
    SELECT DISTINCT doc,
           lower(trim(unnest(doc ->> ['$.name', '$.title', '$.dataset_name', '$.table_name']), ' ')) AS name
    FROM payload_objects
    WHERE feed = 'assets'
), links AS (
    SELECT DISTINCT a.name, b.name AS other FROM given a JOIN given b USING (doc) WHERE a.name <> '' AND b.name <> ''
), connected AS (
    SELECT name, other FROM links
    UNION
    SELECT c.name, l.other FROM connected c JOIN links l ON l.name = c.other
)
SELECT name AS dataset_name, min(other) AS group_name, count(*) AS group_size FROM connected GROUP BY 1
