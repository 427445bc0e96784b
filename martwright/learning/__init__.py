"""Models trained on the feeds: segmentation, risk scoring, forecasting, recommendations and imputation."""
