"""Table-level transforms of the silver and gold zones, and reports over them."""
