-- uses: current_entries, claims(current_entries)
SELECT claims.*, symbol, count(*) OVER (PARTITION BY platform, address) AS claimants
FROM claims JOIN current_entries USING (gecko_id)
