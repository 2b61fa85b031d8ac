-- uses: processed_reviews_cte
SELECT journey, journey_ord, missing_count FROM (
    SELECT 'pre_visit' AS journey, 1 AS journey_ord, count(*) FILTER (WHERE pre_visit_pred IS NULL) AS missing_count FROM matched
    UNION ALL SELECT 'sales', 2, count(*) FILTER (WHERE sales_pred IS NULL) FROM matched
    UNION ALL SELECT 'contract', 3, count(*) FILTER (WHERE contract_pred IS NULL) FROM matched
    UNION ALL SELECT 'after_sales', 4, count(*) FILTER (WHERE after_sales_pred IS NULL) FROM matched
)
