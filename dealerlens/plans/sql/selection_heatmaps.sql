-- uses: selections_cte
SELECT s.selection_id, c.journey, c.journey_label, c.satisfaction,
       count(p.review_id) FILTER (
           WHERE p.ok_store AND p.ok_sat AND p.ok_journey AND p.ok_topic
             AND p.satisfaction = c.satisfaction
             AND CASE c.journey WHEN 'pre_visit' THEN p.pre_visit_pred WHEN 'sales' THEN p.sales_pred
                                WHEN 'contract' THEN p.contract_pred ELSE p.after_sales_pred END = 1
             AND (len(s.known) = 0 OR list_contains(s.known, c.journey))
             AND (len(s.valid_sats) = 0 OR list_contains(s.valid_sats, c.satisfaction))) AS count
FROM sel_full s CROSS JOIN cells c
LEFT JOIN pairs p ON p.selection_id = s.selection_id
GROUP BY ALL
