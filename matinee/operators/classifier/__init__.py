"""Web page classification: feature extraction, four classifiers and evaluation metrics."""
