-- uses: accepted_evaluations
SELECT request_id, ordinal, item ->> 'check_id' AS check_id,
       CASE WHEN word SIMILAR TO 'pass(ed)?' THEN 'Pass' WHEN word SIMILAR TO 'partial(ly)?' THEN 'Partial'
            WHEN word SIMILAR TO 'fail(ed)?' THEN 'Fail' ELSE 'Unknown' END AS status,
       item ->> 'notes' AS notes, env, collected_at AS updated_at, 'status_json' AS updated_by
FROM (
    SELECT *, lower(regexp_replace(item ->> 'status', '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS word
    FROM (SELECT *, unnest(overrides) AS item, (generate_subscripts(overrides, 1) - 1)::INT AS ordinal
          FROM accepted_evaluations)
)
