"""Top-k search in factor space: recommendations, audiences and nearest neighbors."""
