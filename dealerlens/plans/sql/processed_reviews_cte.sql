-- Processed reviews from the raw tables: read (missing-value words and NaN
-- become null), clean, drop empty, label, and merge the first saved
-- prediction per (store_name, stars, review), gaps filled with zero.
WITH raw AS (
    SELECT review_id,
           CASE WHEN store_name IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', '') THEN NULL ELSE store_name END AS store_name,
           CASE WHEN isnan(stars) THEN NULL ELSE stars END AS stars,
           CASE WHEN review IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', '') THEN NULL ELSE review END AS review
    FROM dealer_reviews
),
cleaned AS (
    SELECT review_id, store_name, stars, review,
           NULLIF(trim(regexp_replace(review, '[^A-Za-z0-9.,!?;:''"()/%&-]+', ' ', 'g')), '') AS review_clean
    FROM raw
),
labelled AS (
    SELECT review_id, store_name, stars, review_clean AS review,
           CASE WHEN stars < 4 THEN 'negative' ELSE 'positive' END AS satisfaction
    FROM cleaned
    WHERE review_clean IS NOT NULL
),
saved AS (
    SELECT ord,
           CASE WHEN store_name IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', '') THEN NULL ELSE store_name END AS store_name,
           CASE WHEN isnan(stars) THEN NULL ELSE stars END AS stars,
           CASE WHEN review IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', '') THEN NULL ELSE review END AS review,
           CASE WHEN isnan(pre_visit_prob) THEN NULL ELSE pre_visit_prob END AS pre_visit_prob,
           pre_visit_pred,
           CASE WHEN isnan(sales_prob) THEN NULL ELSE sales_prob END AS sales_prob,
           sales_pred,
           CASE WHEN isnan(contract_prob) THEN NULL ELSE contract_prob END AS contract_prob,
           contract_pred,
           CASE WHEN isnan(after_sales_prob) THEN NULL ELSE after_sales_prob END AS after_sales_prob,
           after_sales_pred
    FROM journey_scores
),
dedup AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY store_name, stars, review ORDER BY ord) AS rn
        FROM saved
    ) WHERE rn = 1
),
matched AS (
    SELECT l.*,
           d.pre_visit_prob, d.pre_visit_pred, d.sales_prob, d.sales_pred,
           d.contract_prob, d.contract_pred, d.after_sales_prob, d.after_sales_pred
    FROM labelled l
    LEFT JOIN dedup d
      ON l.store_name IS NOT DISTINCT FROM d.store_name
     AND l.stars IS NOT DISTINCT FROM d.stars
     AND l.review IS NOT DISTINCT FROM d.review
),
pr AS (
    SELECT review_id, store_name, stars, review, satisfaction,
           coalesce(pre_visit_prob, 0.0) AS pre_visit_prob, coalesce(pre_visit_pred, 0) AS pre_visit_pred,
           coalesce(sales_prob, 0.0) AS sales_prob, coalesce(sales_pred, 0) AS sales_pred,
           coalesce(contract_prob, 0.0) AS contract_prob, coalesce(contract_pred, 0) AS contract_pred,
           coalesce(after_sales_prob, 0.0) AS after_sales_prob, coalesce(after_sales_pred, 0) AS after_sales_pred
    FROM matched
),
d AS (
    SELECT review_id, coalesce(store_name, '') AS store_name, stars,
           coalesce(review, '') AS review, lower(coalesce(review, '')) AS review_lc,
           coalesce(satisfaction, '') AS satisfaction,
           pre_visit_pred, sales_pred, contract_pred, after_sales_pred
    FROM pr
),
cells AS (
    SELECT * FROM (VALUES
        ('pre_visit', 'Pre-visit', 1, 'positive', 1), ('pre_visit', 'Pre-visit', 1, 'negative', 2),
        ('sales', 'Sales', 2, 'positive', 1), ('sales', 'Sales', 2, 'negative', 2),
        ('contract', 'Contract', 3, 'positive', 1), ('contract', 'Contract', 3, 'negative', 2),
        ('after_sales', 'After-sales', 4, 'positive', 1), ('after_sales', 'After-sales', 4, 'negative', 2)
    ) AS t(journey, journey_label, journey_ord, satisfaction, satisfaction_ord)
),
stage_flags AS (
    SELECT d.*, s.journey,
           CASE s.journey WHEN 'pre_visit' THEN pre_visit_pred WHEN 'sales' THEN sales_pred
                          WHEN 'contract' THEN contract_pred ELSE after_sales_pred END AS flag
    FROM d CROSS JOIN (SELECT DISTINCT journey FROM cells) s
)
