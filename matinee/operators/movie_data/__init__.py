"""Cleaning, validation, profiling and title features for users, movies and ratings."""
