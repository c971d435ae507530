"""Models for imputation, forecasting and pattern discovery."""
