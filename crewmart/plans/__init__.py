"""Load plans: staging, dimension and fact merges, and the full star schema loads built from them."""
