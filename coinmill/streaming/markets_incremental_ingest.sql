-- uses: logged_markets
SELECT * EXCLUDE (msg_time) FROM logged_markets
