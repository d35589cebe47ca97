-- uses: visits, purchases
SELECT * FROM visits WHERE uid IN (SELECT uid FROM purchases)
