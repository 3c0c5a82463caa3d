"""DataFrame-to-DataFrame steps: cleaning, profiling, features, similarity, ALS, imputation."""
