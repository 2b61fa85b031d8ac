-- uses: topic_build_cte
SELECT journey, satisfaction, topic_id, keyword_rank, term, score FROM keywords
