"""Score documents by pseudo-likelihood under a masked language model trained on the corpus."""
