-- uses: processed_reviews_cte
SELECT c.journey, c.satisfaction, count(f.review_id) AS document_count,
       count(f.review_id) < 40 AS skipped,
       CASE WHEN count(f.review_id) < 40 THEN 'fewer than 40 documents' END AS reason,
       CASE WHEN count(f.review_id) >= 40
            THEN CAST(greatest(8, least(20, count(f.review_id) // 80)) AS INTEGER) END AS min_cluster_size
FROM cells c
LEFT JOIN stage_flags f
  ON f.journey = c.journey AND f.flag = 1 AND lower(f.satisfaction) = c.satisfaction AND trim(f.review) <> ''
GROUP BY ALL
