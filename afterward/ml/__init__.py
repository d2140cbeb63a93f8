"""Feature engineering, feature encoding, readmission classifiers and score explanations."""
