-- uses: selections_cte
SELECT review_id FROM pairs WHERE selection_id = 2 AND ok_store AND ok_sat AND ok_journey AND ok_topic
