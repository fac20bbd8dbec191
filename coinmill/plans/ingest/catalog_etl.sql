-- uses: delivered_lists
SELECT gecko_id, symbol, name, platforms FROM delivered_lists
