-- All hotspots: named junctions, then density clusters.
SELECT * FROM hotspots
