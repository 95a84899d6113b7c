"""Main-content extraction from web pages: boosted trees score each DOM block, and a tree decoder reconciles the scores."""
