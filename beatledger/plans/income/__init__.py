"""Reports on income by postal zone and its relationship to crime."""
