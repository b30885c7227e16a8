"""DataFrame transformations, from feature engineering to recommendation."""
