"""Feature engineering: category codes, encodings, preprocessing, feature selection and splits."""
