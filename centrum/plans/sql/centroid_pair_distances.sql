-- Distance between every pair of clusters of every saved model.
WITH c AS (SELECT DISTINCT model_id, cluster_id, centroid FROM centroid_sets)
SELECT a.model_id, a.cluster_id AS cluster_a, b.cluster_id AS cluster_b,
  sqrt(list_sum(list_transform(list_zip(a.centroid, b.centroid), lambda p: (p[1] - p[2]) * (p[1] - p[2])))) AS distance
FROM c a JOIN c b ON a.model_id = b.model_id AND a.cluster_id < b.cluster_id
