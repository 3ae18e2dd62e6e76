"""DataFrame -> DataFrame operators: cleaning, proximity, features, serving, ML."""
