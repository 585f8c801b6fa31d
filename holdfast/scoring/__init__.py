"""Silver-to-gold transformations that compute four risk signals and sum them into a churn score."""
