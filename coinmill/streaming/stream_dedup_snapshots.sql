-- uses: markets_etl
SELECT DISTINCT * FROM markets_etl WHERE gecko_id IS NOT NULL AND last_updated IS NOT NULL
