"""Reading source tables and writing exports."""
