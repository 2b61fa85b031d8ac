-- uses: selections_cte
, facet_topics AS (
    SELECT p.selection_id, unnest(p.ords) AS catalog_ord FROM pairs p WHERE ok_store AND ok_sat AND ok_journey
),
avail AS (
    SELECT DISTINCT p.selection_id, s.journey FROM pairs p
    JOIN (SELECT DISTINCT journey FROM cells) s
      ON CASE s.journey WHEN 'pre_visit' THEN p.pre_visit_pred WHEN 'sales' THEN p.sales_pred
                        WHEN 'contract' THEN p.contract_pred ELSE p.after_sales_pred END = 1
    WHERE ok_store AND ok_sat AND ok_topic
),
scope AS (
    SELECT selection_id, journey, min(pos) AS scope_pos FROM (
        SELECT selection_id, unnest(CASE WHEN len(known) > 0 THEN known
                                         ELSE ['pre_visit', 'sales', 'contract', 'after_sales'] END) AS journey,
               generate_subscripts(CASE WHEN len(known) > 0 THEN known
                                        ELSE ['pre_visit', 'sales', 'contract', 'after_sales'] END, 1) AS pos
        FROM sel_full
    ) GROUP BY ALL
),
candidates AS (
    SELECT DISTINCT t.selection_id, c.name, sc.scope_pos, c.catalog_ord
    FROM facet_topics t
    JOIN topic_catalog c ON c.catalog_ord = t.catalog_ord
    JOIN scope sc ON sc.selection_id = t.selection_id AND sc.journey = c.journey
    JOIN avail a ON a.selection_id = t.selection_id AND a.journey = c.journey
    JOIN sel_full s ON s.selection_id = t.selection_id
    WHERE c.satisfaction IS NULL OR len(s.valid_sats) = 0 OR list_contains(s.valid_sats, c.satisfaction)
),
firsts AS (
    SELECT selection_id, name, min((scope_pos, catalog_ord)) AS first FROM candidates GROUP BY ALL
)
, stage_labels AS (
    SELECT * FROM (VALUES ('pre_visit', 'Pre-visit', 1), ('sales', 'Sales', 2),
                          ('contract', 'Contract', 3), ('after_sales', 'After-sales', 4)) AS t(journey, label, journey_ord)
)
SELECT selection_id, 'store' AS facet,
       CAST(row_number() OVER (PARTITION BY selection_id ORDER BY store_name) - 1 AS INTEGER) AS ord,
       store_name AS value, store_name AS label
FROM (SELECT DISTINCT selection_id, store_name FROM pairs WHERE ok_sat AND ok_journey AND ok_topic)
UNION ALL
SELECT selection_id, 'satisfaction',
       CAST(row_number() OVER (PARTITION BY selection_id ORDER BY satisfaction DESC) - 1 AS INTEGER),
       satisfaction, satisfaction
FROM (SELECT DISTINCT selection_id, satisfaction FROM pairs
      WHERE ok_store AND ok_journey AND ok_topic AND satisfaction IN ('positive', 'negative'))
UNION ALL
SELECT a.selection_id, 'journey',
       CAST(row_number() OVER (PARTITION BY a.selection_id ORDER BY l.journey_ord) - 1 AS INTEGER),
       a.journey, l.label
FROM avail a JOIN stage_labels l USING (journey)
UNION ALL
SELECT selection_id, 'topic', CAST(row_number() OVER (PARTITION BY selection_id ORDER BY first) - 1 AS INTEGER),
       name, name
FROM firsts
