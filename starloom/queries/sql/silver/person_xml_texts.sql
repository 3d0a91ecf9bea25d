-- DuckDB has no XML parser. These patterns cover documents that nest at most one level deeper than
-- the fields and are malformed only by being cut off; the unit tests cover the rest.
WITH bodies AS (
    SELECT *, regexp_extract(
        regexp_replace(demographics, '(</?)\w+:', '\1', 'g'),
        '(?s)^(?:<\?xml[^>]*>)?\s*<IndividualSurvey(?:\s[^>]*)?>(.*)</IndividualSurvey>\s*$', 1
    ) AS body
    FROM raw_person
),
children AS (
    SELECT *, regexp_replace(body, '<\w+>\s*(<\w+>[^<]*</\w+>\s*)+</\w+>', '', 'g') AS flat,
        '<(\w+)(?:\s[^>]*)?>(?:<!\[CDATA\[)?([^<]+?)(?:\]\]>)?</' AS element
    FROM bodies
),
found AS (
    SELECT *, regexp_extract_all(flat, element, 1) AS tags, [
        nullif(trim(replace(replace(replace(replace(raw, '&lt;', '<'), '&gt;', '>'), '&#233;', 'é'), '&amp;', '&'), ' '), '')
        FOR raw IN regexp_extract_all(flat, element, 2)
    ] AS contents
    FROM children
)
SELECT *, map_from_entries([(tag, contents[list_position(tags, tag)]) FOR tag IN list_distinct(tags)]) AS texts
FROM found
