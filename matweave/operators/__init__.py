"""Matrix operators that take DataFrames of cells and return DataFrames."""
