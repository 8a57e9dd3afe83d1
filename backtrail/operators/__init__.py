"""Analysis operators that take DataFrames or a ``Lookback`` and return DataFrames."""
