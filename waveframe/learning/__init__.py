"""Machine learning on normalized beats: clustering, neighbour search, classification, anomaly detection and rhythm states."""
