-- uses: topic_matches_cte
SELECT catalog_ord, distinctive FROM catalog_tokens
