-- uses: processed_reviews_cte
SELECT journey, satisfaction, count,
       CASE WHEN count = 0 OR max(count) OVER (PARTITION BY satisfaction) = 0 THEN 0.08
            ELSE 0.2 + 0.75 * count / max(count) OVER (PARTITION BY satisfaction) END AS intensity
FROM (
    SELECT c.journey, c.satisfaction, count(f.review_id) AS count
    FROM cells c
    LEFT JOIN stage_flags f ON f.journey = c.journey AND f.flag = 1 AND f.satisfaction = c.satisfaction
    GROUP BY ALL
)
