-- uses: topic_matches_cte
SELECT journey, satisfaction, catalog_ord, topic_id, name, topic_satisfaction, size, avg_rating,
       document_count, keywords,
       CAST(row_number() OVER (PARTITION BY journey, satisfaction ORDER BY size DESC, catalog_ord) AS INTEGER) AS rank
FROM (
    SELECT h.journey, h.satisfaction, h.catalog_ord, c.topic_id, c.name, c.topic_satisfaction,
           count(*) AS size,
           CAST(printf('%.3f', avg(CASE WHEN isnan(h.stars) THEN NULL ELSE h.stars END)) AS DOUBLE) AS avg_rating,
           c.document_count,
           CASE WHEN len(c.distinctive) > 0 THEN c.distinctive ELSE c.keywords[1:5] END AS keywords
    FROM hits h JOIN catalog_tokens c USING (catalog_ord)
    WHERE h.satisfaction IN ('positive', 'negative')
      AND (c.topic_satisfaction IS NULL OR c.topic_satisfaction = h.satisfaction)
    GROUP BY ALL
)
