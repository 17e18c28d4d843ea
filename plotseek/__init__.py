"""Find books from a description of their plot: TF-IDF indexing, search and evaluation on Spark."""
