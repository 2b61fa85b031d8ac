-- uses: processed_reviews_cte
SELECT review_id, store_name, stars, review, satisfaction FROM labelled
