"""Job plans: each function takes (spark, base_dir) and returns the DataFrame a
job produces from the landed tables in ``base_dir``."""
