-- uses: topic_matches_cte
SELECT review_id, catalog_ord FROM hits
