-- uses: processed_reviews_cte
SELECT review_id, store_name, stars, review, review_lc, satisfaction,
       pre_visit_pred, sales_pred, contract_pred, after_sales_pred
FROM d
