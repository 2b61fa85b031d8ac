-- uses: processed_reviews_cte
SELECT review_id, review_clean FROM cleaned
