-- Each distinct page with its verdict.
-- uses: search_results, search_page_validation
SELECT page.* EXCLUDE (results, is_json), status = 'ok' AS is_ok, n_results
FROM search_results page JOIN search_page_validation USING (fetch_id)
