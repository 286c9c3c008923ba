"""Bond quotes: cleaning, exploratory analysis, feature encoding and a boosted ensemble."""
