-- uses: processed_reviews_cte
SELECT ord,
       CAST(pre_visit_prob > 0.5 AS INTEGER) AS pre_visit_flag,
       CAST(sales_prob > 0.5 AS INTEGER) AS sales_flag,
       CAST(contract_prob > 0.5 AS INTEGER) AS contract_flag,
       CAST(after_sales_prob > 0.5 AS INTEGER) AS after_sales_flag
FROM saved
