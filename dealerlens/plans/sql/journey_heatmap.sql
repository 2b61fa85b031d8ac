-- uses: processed_reviews_cte
SELECT c.journey, c.journey_label, c.journey_ord, c.satisfaction, c.satisfaction_ord,
       count(f.review_id) AS count
FROM cells c
LEFT JOIN stage_flags f ON f.journey = c.journey AND f.flag = 1 AND f.satisfaction = c.satisfaction
GROUP BY ALL
