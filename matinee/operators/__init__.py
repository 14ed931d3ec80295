"""Core data operators: functions that transform DataFrames or fit small models on them."""
