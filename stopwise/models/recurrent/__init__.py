"""A recurrent neural network that models each loop as a sequence of stops."""
