-- After the last batch, the streamed mart is the mart.
-- uses: punctuality_mart
SELECT * FROM punctuality_mart
