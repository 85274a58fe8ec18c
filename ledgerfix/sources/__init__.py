"""Reading the source tables and writing the correction targets."""
