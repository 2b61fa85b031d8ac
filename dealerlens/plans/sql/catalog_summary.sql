WITH grid AS (
    SELECT * FROM (VALUES
        ('pre_visit', 'positive'), ('pre_visit', 'negative'), ('sales', 'positive'), ('sales', 'negative'),
        ('contract', 'positive'), ('contract', 'negative'), ('after_sales', 'positive'), ('after_sales', 'negative')
    ) AS t(journey, satisfaction)
),
slices AS (
    SELECT g.journey, g.satisfaction, count(a.review_id) AS document_count,
           count(DISTINCT a.topic_id) FILTER (WHERE a.topic_id <> -1) AS topics
    FROM grid g LEFT JOIN topic_assignments a ON a.journey = g.journey AND a.satisfaction = g.satisfaction
    GROUP BY ALL
),
rows AS (
    SELECT journey, satisfaction, document_count,
           CASE WHEN document_count < 40 THEN 0 ELSE least(topics, 10) END AS topic_count,
           document_count < 40 AS skipped
    FROM slices
)
SELECT journey, satisfaction, document_count, CAST(topic_count AS INTEGER) AS topic_count, skipped FROM rows
UNION ALL
SELECT journey, NULL, sum(document_count), CAST(sum(topic_count) AS INTEGER), NULL FROM rows GROUP BY journey
