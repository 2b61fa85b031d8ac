-- uses: processed_reviews_cte
, slices AS (
    SELECT s.journey, lower(p.satisfaction) AS satisfaction, p.review_id, trim(p.review) AS review
    FROM pr p
    JOIN (SELECT DISTINCT journey FROM cells) s
      ON CASE s.journey WHEN 'pre_visit' THEN p.pre_visit_pred WHEN 'sales' THEN p.sales_pred
                        WHEN 'contract' THEN p.contract_pred ELSE p.after_sales_pred END = 1
    WHERE p.review IS NOT NULL AND trim(p.review) <> ''
),
per_topic AS (
    SELECT journey, satisfaction, topic_id, count(*) AS document_count, min(review_id) AS first_member
    FROM topic_assignments GROUP BY ALL
),
sized AS (
    SELECT *, sum(document_count) OVER (PARTITION BY journey, satisfaction) AS slice_rows FROM per_topic
),
top AS (
    SELECT * FROM (
        SELECT journey, satisfaction, topic_id, document_count,
               CAST(row_number() OVER (PARTITION BY journey, satisfaction
                                       ORDER BY document_count DESC, first_member) AS INTEGER) AS rank
        FROM sized WHERE slice_rows >= 40 AND topic_id <> -1
    ) WHERE rank <= 10
),
docs AS (
    SELECT a.journey, a.satisfaction, a.topic_id, s.review,
           lower(regexp_replace(s.review, '[^A-Za-z0-9 ]', '', 'g')) AS kept
    FROM topic_assignments a
    JOIN slices s ON s.journey = a.journey AND s.review_id = a.review_id
    WHERE (a.journey, a.satisfaction) IN (SELECT journey, satisfaction FROM top)
),
doc_terms AS (
    SELECT journey, satisfaction, topic_id,
           CASE WHEN kept = '' THEN ['emptydoc'] ELSE regexp_extract_all(kept, '[a-z0-9]{2,}') END AS terms
    FROM docs
),
classes AS (SELECT DISTINCT journey, satisfaction, topic_id FROM docs),
tf AS (
    SELECT journey, satisfaction, topic_id, term, count(*) AS tf
    FROM (SELECT journey, satisfaction, topic_id, unnest(terms) AS term FROM doc_terms)
    GROUP BY ALL
),
n_c AS (
    SELECT c.journey, c.satisfaction, c.topic_id, coalesce(sum(t.tf), 0) AS n_c
    FROM classes c LEFT JOIN tf t USING (journey, satisfaction, topic_id)
    GROUP BY ALL
),
avg_terms AS (SELECT journey, satisfaction, floor(avg(n_c)) AS a FROM n_c GROUP BY ALL),
f_t AS (SELECT journey, satisfaction, term, sum(tf) AS f_t FROM tf GROUP BY ALL),
scores AS (
    SELECT t.journey, t.satisfaction, t.topic_id, t.term,
           t.tf / n.n_c * ln(1 + g.a / f.f_t) AS score
    FROM tf t
    JOIN f_t f USING (journey, satisfaction, term)
    JOIN n_c n USING (journey, satisfaction, topic_id)
    JOIN avg_terms g USING (journey, satisfaction)
),
keywords AS (
    SELECT * FROM (
        SELECT s.journey, s.satisfaction, s.topic_id,
               CAST(row_number() OVER (PARTITION BY s.journey, s.satisfaction, s.topic_id
                                       ORDER BY s.score DESC, s.term) AS INTEGER) AS keyword_rank,
               s.term, s.score
        FROM scores s JOIN top USING (journey, satisfaction, topic_id)
    ) WHERE keyword_rank <= 10
),
samples AS (
    SELECT * FROM (
        SELECT a.journey, a.satisfaction, a.topic_id,
               CAST(row_number() OVER (PARTITION BY a.journey, a.satisfaction, a.topic_id ORDER BY a.review_id) AS INTEGER) AS sample_rank,
               a.review_id, s.review
        FROM topic_assignments a
        JOIN top USING (journey, satisfaction, topic_id)
        JOIN slices s ON s.journey = a.journey AND s.review_id = a.review_id
    ) WHERE sample_rank <= 5
),
names AS (
    SELECT t.journey, t.satisfaction, t.topic_id,
           CASE WHEN count(k.term) > 0
                THEN array_to_string(list(k.term ORDER BY k.keyword_rank)[1:3], ' / ')
                ELSE t.journey || '_' || t.satisfaction || '_' || CAST(t.topic_id AS VARCHAR) END AS name
    FROM top t LEFT JOIN keywords k USING (journey, satisfaction, topic_id)
    GROUP BY t.journey, t.satisfaction, t.topic_id
)
