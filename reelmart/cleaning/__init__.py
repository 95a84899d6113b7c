"""Clean raw inputs: cast types, derive metrics, parse nested lists and link catalog titles to movies."""
