-- uses: processed_reviews_cte
SELECT rule_ord, rule, violations, violations = 0 AS passed FROM (
    SELECT 1 AS rule_ord, 'stars_null' AS rule, count(*) FILTER (WHERE stars IS NULL OR isnan(stars)) AS violations FROM pr
    UNION ALL SELECT 2, 'review_blank', count(*) FILTER (WHERE review IS NULL OR regexp_matches(review, '^\s*$')) FROM pr
    UNION ALL SELECT 3, 'satisfaction_invalid', count(*) FILTER (WHERE satisfaction IS NULL OR satisfaction NOT IN ('positive', 'negative')) FROM pr
    UNION ALL SELECT 4, 'pre_visit_pred_not_binary', count(*) FILTER (WHERE pre_visit_pred NOT IN (0, 1)) FROM pr
    UNION ALL SELECT 5, 'pre_visit_prob_null', count(*) FILTER (WHERE pre_visit_prob IS NULL OR isnan(pre_visit_prob)) FROM pr
    UNION ALL SELECT 6, 'pre_visit_prob_range', count(*) FILTER (WHERE pre_visit_prob < 0 OR pre_visit_prob > 1) FROM pr
    UNION ALL SELECT 7, 'sales_pred_not_binary', count(*) FILTER (WHERE sales_pred NOT IN (0, 1)) FROM pr
    UNION ALL SELECT 8, 'sales_prob_null', count(*) FILTER (WHERE sales_prob IS NULL OR isnan(sales_prob)) FROM pr
    UNION ALL SELECT 9, 'sales_prob_range', count(*) FILTER (WHERE sales_prob < 0 OR sales_prob > 1) FROM pr
    UNION ALL SELECT 10, 'contract_pred_not_binary', count(*) FILTER (WHERE contract_pred NOT IN (0, 1)) FROM pr
    UNION ALL SELECT 11, 'contract_prob_null', count(*) FILTER (WHERE contract_prob IS NULL OR isnan(contract_prob)) FROM pr
    UNION ALL SELECT 12, 'contract_prob_range', count(*) FILTER (WHERE contract_prob < 0 OR contract_prob > 1) FROM pr
    UNION ALL SELECT 13, 'after_sales_pred_not_binary', count(*) FILTER (WHERE after_sales_pred NOT IN (0, 1)) FROM pr
    UNION ALL SELECT 14, 'after_sales_prob_null', count(*) FILTER (WHERE after_sales_prob IS NULL OR isnan(after_sales_prob)) FROM pr
    UNION ALL SELECT 15, 'after_sales_prob_range', count(*) FILTER (WHERE after_sales_prob < 0 OR after_sales_prob > 1) FROM pr
)
