"""Job transformations: functions that take DataFrames or a star schema and return a DataFrame."""
