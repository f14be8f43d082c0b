-- uses: snapshot_stores
-- Stores with a latitude.
SELECT * FROM snapshot_stores WHERE str_lat IS NOT NULL
