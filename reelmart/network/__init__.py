"""Graph analytics on the collaboration network of people, movies and studios."""
