SELECT journey, satisfaction, topic_id, count(*) AS document_count
FROM topic_assignments WHERE topic_id <> -1
GROUP BY ALL
