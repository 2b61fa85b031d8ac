-- uses: topic_matches_cte
, sel AS (
    SELECT selection_id,
           list_distinct(list_filter(list_transform(store_name, lambda x: trim(x)), lambda x: x <> '')) AS stores,
           list_distinct(list_filter(list_transform(satisfaction, lambda x: trim(x)), lambda x: x <> '')) AS sats,
           list_filter(list_transform(journey, lambda x: trim(x)), lambda x: x <> '') AS journey_items,
           list_filter(list_transform(topic, lambda x: trim(x)), lambda x: x <> '') AS topic_items
    FROM dashboard_selections
),
sel_items AS (
    SELECT selection_id, name, min(pos) AS pos FROM (
        SELECT selection_id, unnest(topic_items) AS name, generate_subscripts(topic_items, 1) AS pos FROM sel
    ) GROUP BY ALL
),
resolved AS (
    SELECT selection_id, journey, topic_id, catalog_ord, name FROM (
        SELECT i.selection_id, c.journey, c.topic_id, c.catalog_ord, c.name,
               row_number() OVER (PARTITION BY i.selection_id, c.journey, c.topic_id ORDER BY i.pos, c.catalog_ord) AS rn
        FROM sel_items i JOIN topic_catalog c ON c.name = i.name
    ) WHERE rn = 1
),
sel_full AS (
    SELECT s.*,
           list_filter(s.journey_items, lambda x: x IN ('pre_visit', 'sales', 'contract', 'after_sales')) AS known,
           list_filter(s.sats, lambda x: x IN ('positive', 'negative')) AS valid_sats,
           coalesce((SELECT list(r.catalog_ord) FROM resolved r WHERE r.selection_id = s.selection_id), []) AS topic_ords
    FROM sel s
),
pairs AS (
    SELECT s.selection_id, s.known, s.valid_sats, s.journey_items,
           d.review_id, d.store_name, d.satisfaction,
           d.pre_visit_pred, d.sales_pred, d.contract_pred, d.after_sales_pred,
           coalesce(h.ords, []) AS ords,
           (len(s.stores) = 0 OR list_contains(s.stores, d.store_name)) AS ok_store,
           (len(s.sats) = 0 OR list_contains(s.sats, d.satisfaction)) AS ok_sat,
           (len(s.journey_items) = 0 OR len(list_filter(s.known, lambda j:                 (j = 'pre_visit' AND d.pre_visit_pred = 1) OR (j = 'sales' AND d.sales_pred = 1)
                OR (j = 'contract' AND d.contract_pred = 1) OR (j = 'after_sales' AND d.after_sales_pred = 1))) > 0) AS ok_journey,
           (len(s.topic_items) = 0 OR len(list_intersect(coalesce(h.ords, []), s.topic_ords)) > 0) AS ok_topic
    FROM sel_full s CROSS JOIN d LEFT JOIN hit_ords h ON h.review_id = d.review_id
)
