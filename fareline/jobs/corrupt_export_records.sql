-- Every export row whose document cannot be read whole, with the first problem found.
WITH rows AS (
    SELECT bookingid, raw_json, uploaded_at,
           CASE WHEN json_valid(raw_json) AND json_type(raw_json) = 'OBJECT' THEN raw_json::JSON END AS doc
    FROM booking_exports
),
numbered AS (SELECT row_number() OVER () AS rid, * FROM rows),
ticket_flags AS (
    SELECT rid, bool_or(json_type(t) = 'OBJECT' AND ((json_type(t, '$.segments') IS NOT NULL AND json_type(t, '$.segments') <> 'NULL' AND (json_type(t, '$.segments') <> 'ARRAY' OR (len(json_type(t, '$.segments[*]')) > 0 AND NOT (list_unique(json_type(t, '$.segments[*]')) = 1 AND json_type(t, '$.segments[*]')[1] = 'OBJECT')))) OR (json_type(t, '$.passengers') IS NOT NULL AND json_type(t, '$.passengers') <> 'NULL' AND (json_type(t, '$.passengers') <> 'ARRAY' OR (len(json_type(t, '$.passengers[*]')) > 0 AND NOT (list_unique(json_type(t, '$.passengers[*]')) = 1 AND json_type(t, '$.passengers[*]')[1] = 'OBJECT')))))) AS bad_ticket
    FROM (SELECT rid, json_extract(doc, '$.tickets[' || i || ']') AS t
          FROM (SELECT rid, doc, unnest(range(CASE WHEN json_type(doc, '$.tickets') = 'ARRAY'
                                                  THEN CAST(json_array_length(doc, '$.tickets') AS BIGINT) ELSE 0 END)) AS i
                FROM numbered))
    GROUP BY rid
)
SELECT n.bookingid, n.raw_json, n.uploaded_at,
       CASE WHEN n.raw_json IS NULL THEN 'null'
            WHEN n.doc IS NULL THEN 'malformed'
            ELSE 'bad_element' END AS problem
FROM numbered n LEFT JOIN ticket_flags f ON n.rid = f.rid
WHERE n.raw_json IS NULL OR n.doc IS NULL
   OR (json_type(n.doc, '$.segments') IS NOT NULL AND json_type(n.doc, '$.segments') <> 'NULL' AND (json_type(n.doc, '$.segments') <> 'ARRAY' OR (len(json_type(n.doc, '$.segments[*]')) > 0 AND NOT (list_unique(json_type(n.doc, '$.segments[*]')) = 1 AND json_type(n.doc, '$.segments[*]')[1] = 'OBJECT')))) OR (json_type(n.doc, '$.passengers') IS NOT NULL AND json_type(n.doc, '$.passengers') <> 'NULL' AND (json_type(n.doc, '$.passengers') <> 'ARRAY' OR (len(json_type(n.doc, '$.passengers[*]')) > 0 AND NOT (list_unique(json_type(n.doc, '$.passengers[*]')) = 1 AND json_type(n.doc, '$.passengers[*]')[1] = 'OBJECT')))) OR (json_type(n.doc, '$.tickets') IS NOT NULL AND json_type(n.doc, '$.tickets') <> 'NULL' AND (json_type(n.doc, '$.tickets') <> 'ARRAY' OR (len(json_type(n.doc, '$.tickets[*]')) > 0 AND NOT (list_unique(json_type(n.doc, '$.tickets[*]')) = 1 AND json_type(n.doc, '$.tickets[*]')[1] = 'OBJECT'))))
   OR COALESCE(f.bad_ticket, false)
