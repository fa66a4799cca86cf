"""Machine learning on login events: fraud scoring, anomaly scoring and user segmentation."""
