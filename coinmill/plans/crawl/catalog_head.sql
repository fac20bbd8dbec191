-- uses: batch_assign
SELECT * FROM batch_assign WHERE pos < 100
