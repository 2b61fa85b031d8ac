WITH per_topic AS (
    SELECT journey, satisfaction, topic_id, count(*) AS document_count, min(review_id) AS first_member
    FROM topic_assignments GROUP BY ALL
),
sized AS (
    SELECT *, sum(document_count) OVER (PARTITION BY journey, satisfaction) AS slice_rows FROM per_topic
),
ranked AS (
    SELECT journey, satisfaction, topic_id, document_count,
           CAST(row_number() OVER (PARTITION BY journey, satisfaction
                                   ORDER BY document_count DESC, first_member) AS INTEGER) AS rank
    FROM sized WHERE slice_rows >= 40 AND topic_id <> -1
)
SELECT * FROM ranked WHERE rank <= 10
