-- uses: processed_reviews_cte
SELECT review_id,
       regexp_extract_all(regexp_replace(lower(review), '[^a-z0-9\s]', '', 'g'), '\S+') AS tokens
FROM pr
