"""Training, serving and evaluation of the matrix factorisation recommender."""
