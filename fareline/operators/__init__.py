"""DataFrame-to-DataFrame operators of the fare workflow."""
