-- The ranges of page numbers that each scan never landed.
WITH landed AS (
    SELECT DISTINCT endpoint_id, run_id, account_id, page_no FROM raw_documents WHERE page_no >= 0
), steps AS (
    SELECT *, lag(page_no, 1, -1) OVER (PARTITION BY endpoint_id, run_id, account_id ORDER BY page_no) AS page_before
    FROM landed
)
SELECT endpoint_id, run_id, account_id,
    page_before + 1 AS first_page, page_no - 1 AS last_page, page_no - 1 - page_before AS missing_pages
FROM steps
WHERE page_no - 1 > page_before
