-- uses: markets_etl
SELECT * FROM markets_etl
