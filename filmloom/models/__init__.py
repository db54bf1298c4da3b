"""Machine learning jobs: recommendations, revenue estimates, mismatch detection and key synonyms."""
