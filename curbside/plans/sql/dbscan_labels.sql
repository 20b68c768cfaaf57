-- Cluster label and core flag of each mid-block point.
SELECT id, latitude, longitude, label, is_core FROM dbscan_point_labels
