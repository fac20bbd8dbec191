"""Load the two topics of the message log into tables."""
