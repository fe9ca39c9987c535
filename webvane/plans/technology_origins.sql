SELECT DISTINCT technology, table_id, origin
FROM technology_sets JOIN technology_ids USING (technology)
