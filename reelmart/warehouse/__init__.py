"""The star schema (two fact, five dimension and seven bridge tables) and its load rules."""
