"""Character n-gram analysis of free text: counts, corpus similarity and a next-character model."""
