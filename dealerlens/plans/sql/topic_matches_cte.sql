-- uses: processed_reviews_cte
, catalog_words AS (
    SELECT catalog_ord, journey, satisfaction AS topic_satisfaction, topic_id, name,
           coalesce(keywords, []) AS keywords, document_count,
           list_filter(
               regexp_extract_all(lower(array_to_string(
                   list_concat(coalesce(keywords, []), string_split(coalesce(name, ''), ' ')), ' ')),
                   '[a-z0-9'']+'),
               lambda x: NOT list_contains(['a','an','and','are','as','at','be','by','for','from','had','has','have','he','her','his','i','in','is','it','its','me','my','of','on','or','our','she','so','that','the','their','them','they','this','to','was','we','were','with','you','your','very','car'], x)) AS words
    FROM topic_catalog
),
catalog_tokens AS (
    SELECT * EXCLUDE (words), list_filter(words, lambda x, i: list_position(words, x) = i) AS distinctive
    FROM catalog_words
),
hits AS (
    SELECT f.review_id, f.store_name, f.satisfaction, f.stars, f.review, f.review_lc,
           c.catalog_ord, c.journey, c.topic_satisfaction, c.topic_id, c.name
    FROM stage_flags f
    JOIN catalog_tokens c ON f.journey = c.journey AND f.flag = 1
    WHERE len(c.distinctive) = 0 OR len(list_filter(c.distinctive, lambda k: contains(f.review_lc, k))) > 0
),
hit_ords AS (
    SELECT review_id, list(catalog_ord) AS ords FROM hits GROUP BY review_id
)
