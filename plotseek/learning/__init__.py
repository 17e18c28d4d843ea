"""Models trained on books: clusters, latent factors, shelf classification, topics and ranking."""
