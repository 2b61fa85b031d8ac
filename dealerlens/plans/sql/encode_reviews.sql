-- uses: processed_reviews_cte
, specials AS (
    SELECT coalesce(max(token_id) FILTER (WHERE token = '<PAD>'), 0) AS pad_id,
           coalesce(max(token_id) FILTER (WHERE token = '<UNK>'), 1) AS unk_id
    FROM token_vocab
),
toks AS (
    SELECT review_id,
           regexp_extract_all(regexp_replace(lower(review), '[^a-z0-9\s]', '', 'g'), '\S+')[1:64] AS tokens
    FROM pr
),
ids AS (
    SELECT t.review_id, list(coalesce(v.token_id, sp.unk_id) ORDER BY t.pos) AS ids
    FROM (SELECT review_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos FROM toks) t
    CROSS JOIN specials sp
    LEFT JOIN token_vocab v ON v.token = t.token
    GROUP BY t.review_id
)
SELECT k.review_id, list_resize(coalesce(i.ids, []), 64, sp.pad_id) AS token_ids
FROM toks k CROSS JOIN specials sp LEFT JOIN ids i USING (review_id)
