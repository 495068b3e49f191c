"""Reading inputs and storing outputs: tables, CSV files, models and tracked runs."""
