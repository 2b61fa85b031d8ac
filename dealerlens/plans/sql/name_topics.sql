-- uses: topic_build_cte
SELECT journey, satisfaction, topic_id, name, CAST(NULL AS VARCHAR) AS error FROM names
