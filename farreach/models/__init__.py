"""Model fitting and inference for point and purchase data."""
