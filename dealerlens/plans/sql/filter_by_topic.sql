-- uses: selections_cte
SELECT review_id FROM pairs WHERE selection_id = 2 AND ok_topic
