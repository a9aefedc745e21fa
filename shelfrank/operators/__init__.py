"""DataFrame operators for preparing ratings, training models and evaluating them."""
