"""Generic dimensional-modelling operators over DataFrames."""
