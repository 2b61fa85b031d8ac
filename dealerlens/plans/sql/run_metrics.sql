-- uses: processed_reviews_cte
SELECT (SELECT count(*) FROM raw) AS input_row_count,
       (SELECT count(*) FROM cleaned WHERE review_clean IS NULL) AS empty_review_removed_count,
       count(*) AS final_row_count,
       count(*) FILTER (WHERE satisfaction = 'positive') AS positive_count,
       count(*) FILTER (WHERE satisfaction = 'negative') AS negative_count,
       count(DISTINCT store_name) AS unique_store_count
FROM pr
