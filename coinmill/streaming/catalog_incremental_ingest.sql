-- uses: logged_lists
SELECT * EXCLUDE (msg_time) FROM logged_lists
