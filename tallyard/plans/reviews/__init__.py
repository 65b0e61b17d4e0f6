"""Food review analysis: scores, lengths, term frequencies, topics and sentiment."""
