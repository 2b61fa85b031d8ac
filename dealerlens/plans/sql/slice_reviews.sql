-- uses: processed_reviews_cte
SELECT s.journey, lower(p.satisfaction) AS satisfaction, p.review_id, trim(p.review) AS review
FROM pr p
JOIN (SELECT DISTINCT journey FROM cells) s
  ON CASE s.journey WHEN 'pre_visit' THEN p.pre_visit_pred WHEN 'sales' THEN p.sales_pred
                    WHEN 'contract' THEN p.contract_pred ELSE p.after_sales_pred END = 1
WHERE p.review IS NOT NULL AND trim(p.review) <> ''
