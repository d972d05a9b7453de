"""Machine learning models for churn, purchase intent, customer segmentation, recommendations and forecasting."""
