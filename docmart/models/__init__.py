"""Models trained on warehouse data: recommendations, user segmentation and predictions."""
