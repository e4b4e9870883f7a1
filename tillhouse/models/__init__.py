"""Models trained on the star schema: segmentation, forecasting, recommendation and prediction."""
