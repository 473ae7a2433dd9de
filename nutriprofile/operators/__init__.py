"""DataFrame operators: scaling, centroid assignment, k-means, silhouette, versions."""
