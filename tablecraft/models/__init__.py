"""Train models with MLlib, and evaluate any table of labels and scores."""
