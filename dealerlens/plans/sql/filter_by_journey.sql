-- uses: selections_cte
SELECT review_id FROM pairs WHERE selection_id = 1 AND ok_journey
