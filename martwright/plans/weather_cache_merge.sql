-- uses: weather_snapshot
-- The merged cache equals the current weather snapshot.
SELECT * FROM weather_snapshot
