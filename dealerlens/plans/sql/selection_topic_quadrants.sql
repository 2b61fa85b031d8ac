-- uses: selections_cte
, kept_hits AS (
    SELECT p.selection_id, c.journey, p.satisfaction, c.catalog_ord, c.name, h.stars
    FROM pairs p
    JOIN hits h USING (review_id)
    JOIN catalog_tokens c ON c.catalog_ord = h.catalog_ord
    JOIN sel_full s ON s.selection_id = p.selection_id
    WHERE ok_store AND ok_sat AND ok_journey AND ok_topic
      AND p.satisfaction IN ('positive', 'negative')
      AND (c.topic_satisfaction IS NULL OR c.topic_satisfaction = p.satisfaction)
      AND (len(s.known) = 0 OR list_contains(s.known, c.journey))
      AND (len(s.topic_items) = 0 OR list_contains(s.topic_items, c.name))
),
sized AS (
    SELECT selection_id, journey, satisfaction, catalog_ord, name, count(*) AS size,
           CAST(printf('%.3f', avg(CASE WHEN isnan(stars) THEN NULL ELSE stars END)) AS DOUBLE) AS avg_rating
    FROM kept_hits GROUP BY ALL
),
medians AS (
    SELECT selection_id, journey, satisfaction, median(size) AS size_median, median(avg_rating) AS rating_median
    FROM sized WHERE avg_rating > 0 GROUP BY ALL
),
placed AS (
    SELECT s.*, CASE WHEN s.avg_rating > 0 THEN m.size_median END AS size_median,
           CASE WHEN s.avg_rating > 0 THEN m.rating_median END AS rating_median,
           CAST(row_number() OVER (PARTITION BY s.selection_id, s.journey, s.satisfaction
                                   ORDER BY s.size DESC, s.catalog_ord) AS INTEGER) AS rank
    FROM sized s LEFT JOIN medians m USING (selection_id, journey, satisfaction)
)
SELECT selection_id, journey, satisfaction, catalog_ord, name, size, avg_rating, rank, size_median, rating_median,
       CASE WHEN size_median IS NULL THEN NULL
            WHEN avg_rating < rating_median AND size >= size_median THEN 'critical'
            WHEN avg_rating < rating_median THEN 'watch'
            WHEN size >= size_median THEN 'highVolume'
            ELSE 'lowPriority' END AS quadrant
FROM placed
