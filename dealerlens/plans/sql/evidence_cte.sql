-- uses: topic_matches_cte
, requests AS (
    SELECT request_id, journey, topic, lower(trim(satisfaction)) AS sat,
           list_filter(list_transform(coalesce(store_name, []), lambda x: trim(x)), lambda x: x <> '') AS stores
    FROM idea_requests
    WHERE lower(trim(satisfaction)) IN ('positive', 'negative')
      AND journey IN ('pre_visit', 'sales', 'contract', 'after_sales')
),
name_topics AS (
    SELECT catalog_ord, name FROM (
        SELECT catalog_ord, name, row_number() OVER (PARTITION BY name, journey, topic_id ORDER BY catalog_ord) AS rn
        FROM topic_catalog
    ) WHERE rn = 1
),
first_in_stage AS (
    SELECT name, journey, min(catalog_ord) AS ord FROM topic_catalog GROUP BY ALL
)
, evidence AS (
    SELECT r.request_id, d.review_id, d.store_name, d.stars, d.review
    FROM requests r
    JOIN d ON d.satisfaction = r.sat
          AND CASE r.journey WHEN 'pre_visit' THEN d.pre_visit_pred WHEN 'sales' THEN d.sales_pred
                             WHEN 'contract' THEN d.contract_pred ELSE d.after_sales_pred END = 1
          AND (len(r.stores) = 0 OR list_contains(r.stores, d.store_name))
    WHERE EXISTS (SELECT 1 FROM hits h JOIN name_topics n ON n.catalog_ord = h.catalog_ord
                  WHERE h.review_id = d.review_id AND n.name = r.topic)
      AND NOT EXISTS (SELECT 1 FROM first_in_stage f
                      WHERE f.name = r.topic AND f.journey = r.journey
                        AND NOT EXISTS (SELECT 1 FROM hits h2 WHERE h2.review_id = d.review_id AND h2.catalog_ord = f.ord))
)
