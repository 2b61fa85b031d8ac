-- uses: topic_build_cte
SELECT journey, satisfaction, topic_id, sample_rank, review_id, review FROM samples
