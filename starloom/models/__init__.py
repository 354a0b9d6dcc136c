"""Forecasting, prediction and recommendation models trained on the star schema."""
