-- uses: processed_reviews_cte
SELECT review_id, store_name, stars, review_clean AS review FROM cleaned WHERE review_clean IS NOT NULL
