-- uses: topic_matches_cte
, stats AS (
    SELECT h.journey, h.satisfaction, h.catalog_ord, count(*) AS size,
           CAST(printf('%.3f', avg(CASE WHEN isnan(h.stars) THEN NULL ELSE h.stars END)) AS DOUBLE) AS avg_rating
    FROM hits h JOIN catalog_tokens c USING (catalog_ord)
    WHERE h.satisfaction IN ('positive', 'negative')
      AND (c.topic_satisfaction IS NULL OR c.topic_satisfaction = h.satisfaction)
    GROUP BY ALL
),
usable AS (
    SELECT *, median(CAST(size AS DOUBLE)) OVER w AS size_median, median(avg_rating) OVER w AS rating_median
    FROM stats WHERE size > 0 AND avg_rating > 0
    WINDOW w AS (PARTITION BY journey, satisfaction)
),
classed AS (
    SELECT *, CASE WHEN avg_rating < rating_median
                   THEN CASE WHEN size >= size_median THEN 'critical' ELSE 'watch' END
                   ELSE CASE WHEN size >= size_median THEN 'highVolume' ELSE 'lowPriority' END END AS quadrant
    FROM usable
)
SELECT journey, satisfaction, catalog_ord, size, avg_rating, size_median, rating_median, quadrant,
       CASE satisfaction || ':' || quadrant
           WHEN 'negative:critical' THEN 'Priority fix' WHEN 'negative:highVolume' THEN 'High volume'
           WHEN 'negative:watch' THEN 'Watch' WHEN 'negative:lowPriority' THEN 'Low priority'
           WHEN 'positive:critical' THEN 'Improve' WHEN 'positive:highVolume' THEN 'Strength'
           WHEN 'positive:watch' THEN 'Watch' WHEN 'positive:lowPriority' THEN 'Hidden strength' END AS quadrant_label
FROM classed
