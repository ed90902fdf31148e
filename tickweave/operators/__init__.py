"""DataFrame -> DataFrame transformations of the price feed."""
