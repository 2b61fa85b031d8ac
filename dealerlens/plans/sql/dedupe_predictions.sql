-- uses: processed_reviews_cte
SELECT * FROM dedup
