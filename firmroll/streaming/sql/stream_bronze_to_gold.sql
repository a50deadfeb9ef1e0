SELECT * EXCLUDE (origin, update_id) FROM enriched WHERE origin = 'csv'
