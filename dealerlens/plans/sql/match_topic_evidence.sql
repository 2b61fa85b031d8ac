-- uses: evidence_cte
SELECT r.request_id, count(e.review_id) AS evidence_count
FROM requests r LEFT JOIN evidence e USING (request_id)
GROUP BY r.request_id
