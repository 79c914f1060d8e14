"""Report and analysis operators: functions from DataFrames to a DataFrame."""
