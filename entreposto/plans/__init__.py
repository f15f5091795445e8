"""Business rules for transforming source rows into dimensions and facts and loading them."""
