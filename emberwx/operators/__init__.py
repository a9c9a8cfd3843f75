"""DataFrame operators: parsing, validation, features, time series and models."""
