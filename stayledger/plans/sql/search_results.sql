-- Each distinct page with its array of results and its next cursor, if it has them.
WITH documents AS (
    SELECT DISTINCT ON (fetch_id) * EXCLUDE (body),
        CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM search_pages
), answers AS (
    SELECT *, document -> '$.data.presentation.staysSearch.results' AS answer FROM documents
)
SELECT * EXCLUDE (document, answer), document IS NOT NULL AS is_json,
    CASE WHEN json_type(answer, '$.searchResults') = 'ARRAY'
        THEN json_extract(answer, '$.searchResults[*]') END AS results,
    answer ->> '$.paginationInfo.nextPageCursor' AS next_cursor
FROM answers
