"""Features, MLlib models and rules for forecasting the magnitude and hour of demand peaks."""
