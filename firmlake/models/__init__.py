"""MLlib models that impute missing registry values and find comparable markets."""
