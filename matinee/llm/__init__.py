"""Text corpus preparation for language model training.

Models are fitted on DataFrames and applied as column expressions. Cross-row operators take
a DataFrame, read only the columns they specify and return a new DataFrame.
Throughout the package, null text is treated as empty and text is never truncated.
"""
