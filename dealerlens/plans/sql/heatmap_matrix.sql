-- uses: processed_reviews_cte
SELECT c.journey, c.journey_label, c.journey_ord,
       count(f.review_id) FILTER (WHERE f.satisfaction = 'positive') AS positive,
       count(f.review_id) FILTER (WHERE f.satisfaction = 'negative') AS negative
FROM (SELECT DISTINCT journey, journey_label, journey_ord FROM cells) c
LEFT JOIN stage_flags f ON f.journey = c.journey AND f.flag = 1
GROUP BY ALL
