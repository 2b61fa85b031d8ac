-- uses: processed_reviews_cte
SELECT journey, journey_ord, flagged_count FROM (
    SELECT 'pre_visit' AS journey, 1 AS journey_ord, count(*) FILTER (WHERE pre_visit_pred = 1) AS flagged_count FROM pr
    UNION ALL SELECT 'sales', 2, count(*) FILTER (WHERE sales_pred = 1) FROM pr
    UNION ALL SELECT 'contract', 3, count(*) FILTER (WHERE contract_pred = 1) FROM pr
    UNION ALL SELECT 'after_sales', 4, count(*) FILTER (WHERE after_sales_pred = 1) FROM pr
)
