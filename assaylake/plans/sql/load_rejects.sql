-- uses: delivered_rejects
SELECT * FROM delivered_rejects
