-- uses: selections_cte
SELECT selection_id, journey, topic_id, catalog_ord, name FROM resolved
