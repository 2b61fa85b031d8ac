-- uses: processed_reviews_cte
SELECT s.store_name, c.journey, c.satisfaction, count(f.review_id) AS count
FROM (SELECT DISTINCT store_name FROM d) s
CROSS JOIN cells c
LEFT JOIN stage_flags f
  ON f.store_name = s.store_name AND f.journey = c.journey AND f.flag = 1 AND f.satisfaction = c.satisfaction
GROUP BY ALL
