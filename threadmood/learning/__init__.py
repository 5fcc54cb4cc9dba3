"""Model training jobs: classification, calibration, clustering, topics and effect estimation."""
