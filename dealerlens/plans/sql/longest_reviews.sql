-- uses: evidence_cte
SELECT request_id, rank, review_id, store_name, stars, review, char_len FROM (
    SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY length(review) DESC, review_id) AS INTEGER) AS rank,
           review_id, store_name, CASE WHEN isnan(stars) THEN NULL ELSE stars END AS stars,
           trim(review) AS review, CAST(length(trim(review)) AS INTEGER) AS char_len
    FROM evidence
) WHERE rank <= 5
