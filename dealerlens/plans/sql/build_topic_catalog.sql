-- uses: topic_build_cte
SELECT t.journey, t.satisfaction, t.topic_id, n.name,
       coalesce((SELECT list(k.term ORDER BY k.keyword_rank) FROM keywords k
                 WHERE k.journey = t.journey AND k.satisfaction = t.satisfaction AND k.topic_id = t.topic_id), []) AS keywords,
       t.document_count,
       coalesce((SELECT list(s.review ORDER BY s.sample_rank) FROM samples s
                 WHERE s.journey = t.journey AND s.satisfaction = t.satisfaction AND s.topic_id = t.topic_id), []) AS sample_reviews,
       CAST(row_number() OVER (ORDER BY
            CASE t.journey WHEN 'pre_visit' THEN 1 WHEN 'sales' THEN 2 WHEN 'contract' THEN 3 ELSE 4 END,
            CASE t.satisfaction WHEN 'positive' THEN 1 ELSE 2 END, t.rank) - 1 AS INTEGER) AS topic_ord
FROM top t JOIN names n USING (journey, satisfaction, topic_id)
